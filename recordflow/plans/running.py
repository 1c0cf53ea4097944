"""Helpers for resolving job output folders and running streaming jobs.

When ``spark.recordflow.stateDir`` is set, a job stores its tables and checkpoints in that folder,
and runs are incremental. Otherwise, every run starts from scratch in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from recordflow import settings
from recordflow.operators.positions import filter_unconsumed
from recordflow.operators.records import filter_by_topics
from recordflow.operators.topic_stats import partition_offset_ranges
from recordflow.schemas import ARRIVAL_TIME_COLUMNS
from recordflow.sources.batches import BatchTable
from recordflow.sources.folders import encode_folder_name
from recordflow.sources.tables import (
    read_table_stream,
    file_filter_options,
    read_table,
    list_table_files,
)
from recordflow.sources.workspace import new_folder_path, scratch_scope
from recordflow.streaming.job import StreamJob, deliver


def job_folder(spark: SparkSession, name: str, *variant: object) -> str:
    """Return the folder for the output ``name``. Each ``variant`` gets a separate folder."""
    if state_dir := _state_dir(spark):
        return "/".join(
            [
                state_dir.rstrip("/"),
                name,
                *(encode_folder_name(str(part)) for part in variant),
            ]
        )
    return new_folder_path(spark, name)


def run_available_now(
    job: StreamJob, data_dir: str, *tables: str, start: str = "earliest"
) -> DataFrame:
    """Run a streaming job on the unprocessed files of its input tables and return its result.

    A job that reads the log can set ``start`` to ``latest`` to skip existing records. The starting
    offsets are fixed on the first run, so later runs do not miss records that arrived since.
    """
    start_filter = _build_start_filter(job, data_dir, start)
    streams = (
        read_table_stream(job.spark, data_dir, table, **job.batch_limits)
        for table in tables
    )
    job.drain(*map(start_filter, streams))
    return _result(job)


def run_with_restarts(
    job: StreamJob,
    data_dir: str,
    table: str,
    *,
    topic: str | None = None,
    unused: Sequence[str] = (),
    start: str = "earliest",
) -> DataFrame:
    """Like :func:`run_available_now`, but restart for each stream from :func:`iter_run_streams`."""
    start_filter = _build_start_filter(job, data_dir, start)
    with scratch_scope():
        for stream in iter_run_streams(
            job, data_dir, table, topic=topic, unused=unused
        ):
            job.drain(start_filter(stream))
    return _result(job)


def iter_run_streams(
    job: StreamJob,
    data_dir: str,
    table: str,
    count: int = 2,
    *,
    topic: str | None = None,
    unused: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield an input stream over ``table`` for each successive run of a job.

    With a state folder, each invocation already resumes the previous one, so one stream is yielded.
    Without one, no later invocation resumes the job, so the table is fed in up to ``count``
    increments: each stream exposes one more file, and the last exposes all of them. Only a
    single-file table has to be copied for this. The copy is filtered to ``topic`` and omits the
    ``unused`` columns.
    """
    spark, limits = job.spark, job.batch_limits
    files = [] if _state_dir(spark) else list_table_files(spark, data_dir, table)
    if len(files) == 1:
        source_df = read_table(spark, data_dir, table).drop(*unused)
        source_df = source_df if topic is None else filter_by_topics(source_df, topic)
        yield from deliver(source_df, ARRIVAL_TIME_COLUMNS[table], count, **limits)
        return
    # A job without batch limits needs all pending files at once.
    for num_files in range(1, min(count, len(files)) if limits else 0):
        yield read_table_stream(
            spark, data_dir, table, **limits, **file_filter_options(files[:num_files])
        )
    yield read_table_stream(spark, data_dir, table, **limits)


def _state_dir(spark: SparkSession) -> str | None:
    return spark.conf.get(settings.STATE_DIR, None)


def _result(job: StreamJob) -> DataFrame:
    if not _state_dir(job.spark):
        job.finish()
    return job.result()


def _build_start_filter(
    job: StreamJob, data_dir: str, start: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops records before the job's starting offsets."""
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    schema = "topic string, partition_id bigint, next_offset bigint"
    start_offsets = BatchTable(job.spark, f"{job.folder}/start", schema)
    if start == "latest" and not job.has_run:
        offset_ranges = partition_offset_ranges(
            read_table(job.spark, data_dir, "topic_records")
        )
        start_offsets.append(
            offset_ranges.withColumnRenamed("end_offset", "next_offset"), batch_id=0
        )
    return lambda stream: (
        filter_unconsumed(stream, start_offsets.read())
        if start_offsets.batch_ids()
        else stream
    )
