"""Working folders on the storage that all executors share.

Intermediate results live in files rather than in executor memory, so losing an executor never
loses them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.folders import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A cluster must name one. A local session that names none gets a temporary folder, which lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(spark, f"file://{tempfile.gettempdir()}", "recordflow")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder whose name starts with ``prefix``."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when its :func:`scratch_scope` or the process ends."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), prefix)
    folder.remove_at_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch folders on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch folder and read it back.

    Use this before reading an expensive result several times. Unlike ``checkpoint()``, it supports
    column pruning on each read.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)
