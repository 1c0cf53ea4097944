"""Tests for batch tables, topic stores, text file sources and staging directories."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordflow.operators.messages import to_messages
from recordflow.schemas import LOG_HEADERS_SCHEMA
from recordflow.sources import folders, workspace
from recordflow.sources.batches import COMPRESSIONS, BatchTable, MergeTable
from recordflow.sources.lines import lines_from_files
from recordflow.sources.tables import read_table
from recordflow.sources.topics import DeliveryError, TopicStore
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def numbers(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), "id bigint")


def test_new_table_is_empty(numbers):
    assert numbers.read().dtypes == [("id", "bigint")]
    assert numbers.read().count() == 0


def test_append_ignores_replayed_batch_and_rejects_older_batch(spark, numbers):
    for batch_id, size in [(0, 1), (1, 2), (1, 9)]:
        numbers.append(spark.range(size), batch_id)
    with pytest.raises(ValueError, match="is at batch 1"):
        numbers.append(spark.range(9), 0)
    assert collect_sorted_rows(numbers.read_numbered()) == [(0, 0), (0, 1), (1, 1)]


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, numbers, tmp_path):
    numbers.append(spark.range(9), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert numbers.read().count() == 0
    numbers.append(spark.range(2), 0)
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,)]


def test_batch_committed_by_two_runs_is_read_once(spark, numbers, tmp_path):
    numbers.append(spark.range(2), 0)
    shutil.copytree(next(tmp_path.iterdir()), tmp_path / f"batch=000000-{'f' * 32}")
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,)]


def test_vacuum_removes_only_batches_written_by_same_instance(spark, numbers, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    (other_writer_dir,) = tmp_path.iterdir()
    numbers.append(spark.range(1, 2))
    numbers.replace(numbers.read().selectExpr("id + 10 AS id"))
    assert len(numbers.replaced_folders()) == 2
    numbers.vacuum()
    assert numbers.replaced_folders() == [str(other_writer_dir)]
    assert other_writer_dir.exists() and len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(numbers.read()) == [(10,), (11,)]


def test_upserts_accumulate_across_compactions(spark, tmp_path, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    table = MergeTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    for size in range(1, 8):
        table.upsert(spark.range(size).withColumn("n", lit(1)))
    assert table.batch_ids() == [3, 5, 6]
    assert collect_sorted_rows(table.merged()) == [
        (row_id, 7 - row_id) for row_id in range(7)
    ]


def messages(spark, *rows):
    df = make_dataframe(spark, "seq bigint, name string, key string", rows)
    return to_messages(df, col("name"), col("seq").cast("string"), key="key")


def test_offsets_continue_across_runs(spark, tmp_path):
    for batch in [
        [(2, "a", "0"), (1, "a", "0")],
        [(3, "b", "0")],
        [(4, "a", "0"), (5, "a", "2")],
    ]:
        topics = TopicStore(spark, str(tmp_path), partitions=3)
        assert topics.publish(messages(spark, *batch), ["seq"]) == len(batch)
    assert collect_sorted_rows(
        topics.replay(), "record_value", "topic", "partition_id", "record_offset"
    ) == [
        (b"1", "a", 2, 0),
        (b"2", "a", 2, 1),
        (b"3", "b", 2, 0),
        (b"4", "a", 2, 2),
        (b"5", "a", 1, 0),
    ]
    assert collect_sorted_rows(topics.ends()) == [("a", 1, 1), ("a", 2, 3), ("b", 2, 1)]


def test_murmur2_partitioning_matches_jvm_clients(spark, tmp_path, as_if_large):
    topics = TopicStore(spark, str(tmp_path), partitions=3, key_hash="murmur2")
    topics.publish(
        messages(spark, *((n, "a", key) for n, key in enumerate("012012"))), ["seq"]
    )
    rows = collect_sorted_rows(
        topics.replay(), "record_value", "partition_id", "record_offset"
    )
    assert [row[1:] for row in rows] == [(2, 0), (0, 0), (2, 1), (2, 2), (0, 1), (2, 3)]


def test_topic_store_rejects_partition_count_change(spark, tmp_path):
    TopicStore(spark, str(tmp_path), partitions=3).create()
    with pytest.raises(ValueError, match="routes keys by crc32-modulo-3"):
        TopicStore(spark, str(tmp_path), partitions=4).publish(
            messages(spark, (1, "a")), ["seq"]
        )


def test_publish_fails_if_record_is_not_stored(spark, tmp_path, monkeypatch):
    original_append = BatchTable.append
    monkeypatch.setattr(
        BatchTable,
        "append",
        lambda self, df, *args: original_append(self, df.limit(1), *args),
    )
    with pytest.raises(DeliveryError, match="2 records were sent"):
        TopicStore(spark, str(tmp_path)).publish(
            messages(spark, (1, "a"), (2, "a")), ["seq"]
        )


@pytest.mark.parametrize("compression", COMPRESSIONS)
def test_archive_round_trip_is_lossless(spark, odd_data, tmp_path, compression):
    records = read_table(spark, odd_data, "topic_records")
    archive = TopicStore(
        spark, str(tmp_path), headers=LOG_HEADERS_SCHEMA, compression=compression
    )
    archive.archive(records)
    assert collect_sorted_rows(archive.replay()) == collect_sorted_rows(records)
    codec = (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
    )
    assert (codec == "UNCOMPRESSED") == (compression == "none")


def test_archive_deduplicates_overlapping_batches(spark, odd_data, tmp_path):
    records = read_table(spark, odd_data, "topic_records")
    archive = TopicStore(spark, str(tmp_path), headers=LOG_HEADERS_SCHEMA)
    for batch in (records.filter("record_offset % 2 = 0"), records, records):
        archive.archive(batch)
    assert collect_sorted_rows(archive.replay()) == collect_sorted_rows(records)


def test_replay_prunes_other_partitions(spark, odd_data, tmp_path):
    records = read_table(spark, odd_data, "topic_records")
    archive = TopicStore(spark, str(tmp_path), headers=LOG_HEADERS_SCHEMA)
    archive.archive(records)
    # Deliberately corrupt the other partitions' files so that reading any of them would fail.
    for file in tmp_path.rglob("*.parquet"):
        if not file.match("topic_folder=orders-*/partition_id=2/*"):
            file.write_bytes(b"ruined for this test")
    expected = records.filter("topic = 'orders' AND partition_id = 2")
    assert collect_sorted_rows(archive.replay(["orders"], [2])) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("keep_empty", [True, False])
def test_line_order_is_preserved_across_file_splits(
    spark, tmp_path, as_if_large, configure, keep_empty
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    files = {
        "a": [f"{n}\r" if n % 7 else "" for n in range(300)],
        "b": [" ", "no final line feed"],
    }
    (tmp_path / "a").write_bytes("\n".join([*files["a"], ""]).encode())
    (tmp_path / "b").write_bytes("\n".join(files["b"]).encode())
    rows = collect_sorted_rows(lines_from_files(spark, str(tmp_path), keep_empty))
    assert [(Path(path).name, *rest) for path, *rest in rows] == [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(line for line in lines if line or keep_empty)
    ]


def test_stage_writes_to_checkpoint_dir(spark):
    files = workspace.stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in file for file in files
    )


def test_scratch_scope_removes_only_data_staged_inside_it(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.scratch_scope():
        files = workspace.stage(outer_df).inputFiles()
    assert not any(folders.exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    sc, checkpoint_dirs = spark.sparkContext, [None]
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(sc, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.get_checkpoint_dir(spark)
    monkeypatch.setattr(sc, "master", "local[2]")
    assert (
        workspace.get_checkpoint_dir(spark)
        == workspace.get_checkpoint_dir(spark)
        == checkpoint_dirs[1]
    )


def test_empty_batch_of_partitioned_table_is_readable(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id bigint, part string", partition_by=["part"]
    )
    table.append(spark.range(0))
    assert table.batch_ids() == [0] and collect_sorted_rows(table.read_numbered()) == []
