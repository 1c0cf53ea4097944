"""Tuning settings, read from the Spark session so that ``--conf`` can override them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Approximate maximum number of rows per key in one task. Larger groups are split or salted.
ROWS_PER_SPAN = Setting("spark.recordflow.rowsPerSpan", 250_000)

# Broadcast join threshold. Larger lookup tables are shuffled instead.
BROADCAST_BYTES = Setting("spark.recordflow.broadcastBytes", 64 * 1024 * 1024)

# Number of salt buckets used to spread each hot key across tasks in a shuffled lookup join.
HOT_KEY_SALTS = Setting("spark.recordflow.hotKeySalts", 1024)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.recordflow.filesPerBatch", 10_000)

# Number of state partitions for a streaming aggregation. Cannot be changed after the first run.
STATE_PARTITIONS = Setting("spark.recordflow.statePartitions", 16)

# Folder where jobs persist their tables and checkpoints between runs.
STATE_DIR = "spark.recordflow.stateDir"
