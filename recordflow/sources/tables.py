"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from recordflow.schemas import TABLE_SCHEMAS
from recordflow.sources import folders

# A corrupt or missing file must fail the job, even if the cluster is configured to ignore it.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a folder."""
    reader = spark.read.schema(TABLE_SCHEMAS[table]).options(**_STRICT_READ_OPTIONS)
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read all stored records of ``topic``, from the earliest offset to the latest."""
    return read_table(spark, data_dir, "topic_records").filter(col("topic") == topic)


def list_table_files(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return a table's sorted data file names, excluding files inside partition folders."""
    names = folders.list_folder(spark, f"{data_dir}/{table}.parquet")
    return sorted(name for name in names if name[0] not in "_." and "=" not in name)


def file_filter_options(file_names: Sequence[str]) -> dict[str, str]:
    """Return a ``pathGlobFilter`` reader option that matches only ``file_names``."""
    escaped = (re.sub(r"\W", r"\\\g<0>", name) for name in file_names)
    return {"pathGlobFilter": "{" + ",".join(escaped) + "}"}


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: str | int,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, passing ``options`` to the Spark reader."""
    reader = spark.readStream.schema(schema).options(**_STRICT_READ_OPTIONS, **options)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    **options: str | int,
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return read_folder_stream(
        spark, pattern, TABLE_SCHEMAS[table], files_per_batch, **options
    )
