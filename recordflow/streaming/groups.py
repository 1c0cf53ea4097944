"""Stream the log to multiple consumer groups, each with its own starting offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.text import safe_folder_name
from recordflow.operators.joins import lookup_join
from recordflow.operators.offset_filters import in_offset_ranges
from recordflow.operators.positions import (
    is_pending,
    normalize_reset_policy,
    resolve_starting_offsets,
)
from recordflow.schemas import (
    GROUP_PARTITION_KEY,
    TOPIC_PARTITION_KEY,
    POSITION_SCHEMA,
    TABLE_SCHEMAS,
)
from recordflow.sources.batches import BatchTable
from recordflow.streaming.job import StreamJob


class ConsumerGroupFanOut(StreamJob):
    """Reads the log once and writes the records partitioned by consumer group."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = f"{folder}/records"
        # A row with a null partition_id holds the group's reset policy for unlisted partitions.
        self._starts = BatchTable(
            spark, f"{folder}/starts", f"{POSITION_SCHEMA}, basis string"
        )

    def admit(
        self,
        subscriptions: DataFrame,
        committed_offsets: DataFrame,
        existing_records: DataFrame,
    ) -> None:
        """Resolve new groups' starting offsets against ``existing_records`` and pin them permanently.

        Committed offsets take precedence over the reset policy. Under ``latest``, partitions
        created afterwards are read from the beginning.
        """
        new_subscriptions = self._starts.missing(subscriptions, ["group_id", "topic"])
        if new_subscriptions.isEmpty():
            return
        policies = new_subscriptions.select(
            "group_id", "topic", normalize_reset_policy().alias("basis")
        )
        end_offsets = resolve_starting_offsets(
            new_subscriptions, committed_offsets, existing_records
        ).filter(col("basis") == "latest")
        resume_offsets = committed_offsets.join(
            new_subscriptions, ["group_id", "topic"], "semi"
        ).withColumn("basis", lit("saved"))
        self._starts.append(
            end_offsets.unionByName(resume_offsets).unionByName(
                policies, allowMissingColumns=True
            )
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        pending_records = self._with_starts(records).filter(
            (col("basis") != "error") & is_pending()
        )
        group_folder = safe_folder_name("group_id").alias("group_folder")
        stream_writer = pending_records.select(
            "group_id", "basis", *records.columns, group_folder
        ).writeStream
        return (
            stream_writer.format("parquet")
            .partitionBy("group_folder")
            .options(path=self.output)
        )

    def result(self) -> DataFrame:
        return self._written().drop("group_folder")

    def read_by(self, group_id: str) -> DataFrame:
        """Return the records consumed by one group, scanning only its output partition."""
        matches_group = (col("group_folder") == safe_folder_name(lit(group_id))) & (
            col("group_id") == group_id
        )
        return self._written().filter(matches_group).drop("group_folder")

    def unread_partitions(self, records: DataFrame) -> DataFrame:
        """Return partitions where a group has no committed offset and no usable reset policy."""
        group_partitions = self._with_starts(
            records.select(*TOPIC_PARTITION_KEY).distinct()
        )
        return group_partitions.filter(col("basis") == "error").select(
            *GROUP_PARTITION_KEY
        )

    def _written(self) -> DataFrame:
        schema = f"group_id string, basis string, {TABLE_SCHEMAS['topic_records']}, group_folder string"
        return self.spark.read.schema(schema).parquet(self.output)

    def _with_starts(self, df: DataFrame) -> DataFrame:
        starting_offsets = self._starts.read()
        is_policy = col("partition_id").isNull()
        policies = starting_offsets.filter(is_policy).select(
            "group_id", "topic", col("basis").alias("policy")
        )
        per_group_df = lookup_join(
            df.filter(in_offset_ranges(policies)), policies, ["topic"]
        )
        joined_df = lookup_join(
            per_group_df,
            starting_offsets.filter(~is_policy),
            GROUP_PARTITION_KEY,
            "left",
        )
        return joined_df.withColumn("basis", coalesce("basis", "policy"))
