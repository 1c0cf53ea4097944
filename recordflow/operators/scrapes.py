"""Parse raw metric scrapes into samples, and detect scrape gaps and outages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    min_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    timestamp_millis,
    when,
)

from recordflow.functions import sample_lines
from recordflow.functions.clock import micros_between
from recordflow.functions.columns import with_columns_no_pushdown, floor_div
from recordflow.operators.split_window import (
    SplitWindow,
    count_before,
    last_before,
    with_running_aggregates,
)
from recordflow.schemas import TARGET_KEY
from recordflow.sources.workspace import stage

SCRAPE_ORDER = ("scraped_at", "scrape_id")


def is_successful_scrape() -> Column:
    """Return whether a scrape has HTTP status 200. The result is never null."""
    return col("http_status").eqNullSafe(200)


def parse_scrapes(
    scrapes: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Parse deduplicated successful scrapes into one row per line, skipping blanks and comments.

    ``well_formed`` lines produce a sample with the line's timestamp, falling back to the scrape
    time. Malformed lines have null sample columns. If ``metrics`` is given, only lines that start
    with one of those names are parsed.
    """
    if metrics is not None:
        scrapes = scrapes.withColumn("body_text", _mask_other_metrics(metrics))
    # Deduplicating first also improves parallelism: scrapes compress so well that one small file
    # can take minutes to parse, and shuffling a body costs far less than parsing it.
    unique_scrapes = scrapes.filter(is_successful_scrape()).dropDuplicates(
        ["scrape_id"]
    )
    line = col("line")
    lines = unique_scrapes.select(
        "scrape_id",
        *TARGET_KEY,
        "scraped_at",
        posexplode(split("body_text", "\n")).alias("line_no", "line"),
    )
    lines = lines.filter(~sample_lines.is_blank_or_comment(line))
    name, labels, value, millis = (get("fields", index) for index in range(4))
    sorted_labels = sample_lines.label_text(sample_lines.label_pairs(labels))
    parsed = lines.withColumn(
        "fields", sample_lines.parse_sample_line(line)
    ).withColumn(
        "label_text", when(labels.contains(","), sorted_labels).otherwise(labels)
    )
    line_ts = when(millis != "", timestamp_millis(millis.cast("bigint")))
    sample = struct(
        name.alias("metric_name"),
        "label_text",
        coalesce(line_ts, "scraped_at").alias("sample_ts"),
        value.cast("double").alias("sample_value"),
    )
    well_formed = sample_lines.has_distinct_labels("label_text")
    return with_columns_no_pushdown(parsed, sample=when(well_formed, sample)).select(
        "scrape_id",
        col("line_no").cast("bigint"),
        *TARGET_KEY,
        "sample.*",
        "scraped_at",
        "line",
        col("sample").isNotNull().alias("well_formed"),
    )


def _mask_other_metrics(metrics: Sequence[str]) -> Column:
    """Blank out body lines that do not belong to ``metrics``, preserving line numbers."""
    name_pattern = "|".join(map(re.escape, metrics))
    # The d flag (UNIX_LINES) makes line feed the only line terminator.
    return regexp_replace(
        "body_text", rf"(?md)^(?![^\S\n]*+(?:{name_pattern})[ {{]).++", ""
    )


def scraped_samples(
    scrapes: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the samples from :func:`parse_scrapes`, dropping malformed lines."""
    return (
        parse_scrapes(scrapes, metrics)
        .filter("well_formed")
        .drop("line", "well_formed")
    )


def find_scrape_gaps(scrapes: DataFrame) -> DataFrame:
    """Find gaps of more than 1.5 scrape intervals between a target's consecutive scrapes."""
    scrape_times = scrapes.select("scrape_id", *TARGET_KEY, "scraped_at", "interval_s")
    with_next = SplitWindow(scrape_times, TARGET_KEY, SCRAPE_ORDER).with_columns(
        scrape_times.distinct(), {"gap_end": last_before("scraped_at")}, descending=True
    )
    gap = micros_between("scraped_at", "gap_end")
    interval = col("interval_s").cast("bigint") * 1_000_000
    return with_next.filter((interval > 0) & (2 * gap > 3 * interval)).select(
        "scrape_id",
        *TARGET_KEY,
        col("scraped_at").alias("gap_start"),
        "gap_end",
        (floor_div(2 * gap + interval, 2 * interval) - 1).alias("missed"),
    )


def find_outages(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed scrapes for each target.

    ``attempts`` has one row per scrape with a boolean ``failed``. ``alert_at`` is the time of the
    failure that reaches the threshold, and ``recovered_at`` is null while the outage is ongoing.
    """
    failed = col("failed")
    numbered = with_running_aggregates(
        attempts,
        TARGET_KEY,
        SCRAPE_ORDER,
        position=count_before(),
        run=count_before(~failed),
        after_failure=last_before(failed),
    )
    # ``run`` counts prior successes, so it groups failures with the success that ends them.
    outage_scrapes = stage(numbered.filter(failed | col("after_failure")))
    runs = outage_scrapes.groupBy(*TARGET_KEY, "run").agg(
        min_by("scrape_id", "position").alias("first_scrape_id"),
        F.min("scraped_at").alias("down_at"),
        (F.min("position") + min_failures - 1).alias("position"),
        count_if(failed).alias("failed_scrapes"),
        F.max(when(~failed, col("scraped_at"))).alias("recovered_at"),
    )
    alerts = outage_scrapes.select(
        *TARGET_KEY, "position", col("scraped_at").alias("alert_at")
    )
    return (
        runs.filter(col("failed_scrapes") >= min_failures)
        .join(alerts, [*TARGET_KEY, "position"])
        .select(
            "first_scrape_id",
            *TARGET_KEY,
            "down_at",
            "alert_at",
            "failed_scrapes",
            "recovered_at",
        )
    )
