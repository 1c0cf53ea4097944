"""Run streaming jobs continuously, on a schedule, or over historical data."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow import settings
from recordflow.functions.clock import format_interval
from recordflow.operators.time_range import split_by_range
from recordflow.sources import folders
from recordflow.sources.tables import read_folder_stream
from recordflow.sources.workspace import scratch_folder

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_LAUNCHING = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint under ``folder``.

    There is no other state, so a new instance on the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        # Session config overrides that apply only to this job's query.
        self.query_settings: dict[str, str] = {}
        # File source options that limit the micro-batch size.
        self.batch_limits = {"maxFilesPerTrigger": settings.FILES_PER_BATCH.get(spark)}

    @property
    def has_run(self) -> bool:
        """Whether the job has a checkpoint."""
        return folders.exists(self.spark, f"{self.folder}/progress")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input streams and configure the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, interval: timedelta = timedelta(seconds=10)
    ) -> StreamingQuery:
        """Process the input every ``interval`` until the returned query is stopped."""
        return self._launch(
            self.writer(*streams).trigger(processingTime=format_interval(interval))
        )

    def drain(self, *streams: DataFrame, time_limit: timedelta | None = None) -> bool:
        """Process the available input, checkpoint and stop. Return whether the run finished.

        A run that reaches ``time_limit`` leaves the backlog for the next run. It always completes
        at least one batch, so repeated runs make progress regardless of the limit.
        """
        query = self._launch(self.writer(*streams).trigger(availableNow=True))
        try:
            if time_limit is None:
                query.awaitTermination()
                finished = True
            else:
                finished = query.awaitTermination(
                    max(time_limit.total_seconds(), _POLL_SECONDS)
                )
                while not finished and not self._has_gone_on(query):
                    finished = query.awaitTermination(_POLL_SECONDS)
        finally:
            query.stop()
        logger.info(
            "%s %s", self.folder, "finished" if finished else "reached its time limit"
        )
        return bool(finished)

    def finish(self) -> None:
        """Flush any rows buffered for late data, once the input has ended."""

    def _has_gone_on(self, query: StreamingQuery) -> bool:
        """Return whether the query has completed a batch and planned the next one."""
        last_progress = query.lastProgress
        offset_log_path = f"{self.folder}/progress/offsets"
        return last_progress is not None and folders.exists(
            self.spark, f"{offset_log_path}/{last_progress.batchId + 1}"
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query snapshots the session config when it starts.
        conf = self.spark.conf
        with _LAUNCHING, ExitStack() as stack:
            for name, value in self.query_settings.items():
                stack.callback(conf.set, name, conf.get(name))
                conf.set(name, value)
            return writer.start(checkpointLocation=f"{self.folder}/progress")


def deliver(
    history_df: DataFrame, time_column: str, num_chunks: int, **batch_limits: int
) -> Iterator[DataFrame]:
    """Replay a table, unchanged, into a landing folder in consecutive ranges of ``time_column``.

    Yields a streaming DataFrame over the folder after each chunk is written.
    """
    spark = history_df.sparkSession
    landing_folder = scratch_folder(spark, "inbox")
    for chunk in split_by_range(history_df, time_column, num_chunks):
        chunk.write.parquet(landing_folder, mode="append")
        yield read_folder_stream(
            spark, landing_folder, history_df.schema, **batch_limits
        )
