"""Split a text column or a folder of text files into numbered lines.

Both functions return ``input_id``, ``line_no`` (zero-based per input, assigned after filtering) and
``line``. Text is split on line feeds only and is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from recordflow.functions.text import split_lines
from recordflow.operators.split_window import count_before, with_running_aggregates
from recordflow.sources.workspace import stage


def lines_from_column(
    df: DataFrame, text_column: str, keep_empty: bool = True
) -> DataFrame:
    """Explode ``text_column`` into one row per line, keeping other columns. Needs no shuffle."""
    lines = posexplode(split_lines(text_column, keep_empty)).alias("line_no", "line")
    return df.select("*", lines).drop(text_column)


def lines_from_files(
    spark: SparkSession, folder: str, keep_empty: bool = True
) -> DataFrame:
    """Read the text files in ``folder`` as one row per line, with the file path as ``input_id``.

    Large files are split across tasks, so each task records the line order within its own split.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("input_id"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    staged_df = stage(lines if keep_empty else lines.filter(col("line") != ""))
    order_by = ["block_start", "read_order"]
    numbered_df = with_running_aggregates(
        staged_df, ["input_id"], order_by, line_no=count_before()
    )
    return numbered_df.select("input_id", "line_no", "line")
