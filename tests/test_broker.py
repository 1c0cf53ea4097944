"""Tests for the options and rows exchanged with the Kafka connector, using fake addresses."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from recordflow.plans.topics.jobs import broker_bridge
from recordflow.sources.broker import Broker, from_connector_rows, to_connector_rows
from tests.support import Inbox, at, make_dataframe, collect_sorted_rows, write_tables

SERVERS = ["one.invalid:9092", "two.invalid:9092"]
CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def test_writer_options():
    broker = Broker(
        SERVERS, "zstd", acks="1", retries=3, client_options={"linger.ms": "10"}
    )
    assert broker.writer_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.compression.type": "zstd",
        "kafka.acks": "1",
        "kafka.retries": "3",
        "kafka.retry.backoff.ms": "300",
        "kafka.enable.idempotence": "false",
        "kafka.linger.ms": "10",
    }
    assert Broker(SERVERS).writer_options()["kafka.enable.idempotence"] == "true"


def test_reader_options():
    assert Broker(SERVERS).reader_options(["a"])["startingOffsets"] == "earliest"
    assert Broker(SERVERS[:1]).reader_options(
        ["a", "b"], "audit", {"a": {0: 100}}, 500
    ) == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "kafka.group.id": "audit",
        "subscribe": "a,b",
        "startingOffsets": '{"a": {"0": 100}}',
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
    }


@pytest.mark.parametrize(
    "wrong", [{"servers": SERVERS[0]}, {"compression": "zip"}, {"acks": "2"}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Broker(**{"servers": SERVERS, **wrong})


def test_builds_broker_from_session_config(spark, configure):
    assert Broker.from_session(spark) is None
    configure("spark.recordflow.broker.servers", ",".join(SERVERS))
    configure("spark.recordflow.broker.retries", 2)
    assert Broker.from_session(spark) == Broker(SERVERS, retries=2)


def test_converts_external_producer_rows_to_topic_records(spark):
    connector_df = make_dataframe(
        spark, CONNECTOR_SCHEMA, [(b"k", None, "t", 2, 2**40, at(5), None)]
    )
    expected_df = make_dataframe(
        spark, "topic_records", [("t", 2, 2**40, b"k", None, at(5), at(5))]
    )
    assert from_connector_rows(connector_df).dtypes == expected_df.dtypes
    assert collect_sorted_rows(
        from_connector_rows(connector_df)
    ) == collect_sorted_rows(expected_df)


def test_records_without_a_partition_defer_to_the_client_partitioner(spark):
    schema = "topic string, record_key binary, record_value binary, record_ts timestamp"
    (row,) = to_connector_rows(
        make_dataframe(spark, schema, [("t", None, b"v", at(0))])
    ).collect()
    assert (row.partition, row.key, row.value) == (None, None, b"v")
    assert dict(row.headers) == {"record_ts": b"1740960000000000"}


@pytest.fixture
def connector_calls(spark, monkeypatch):
    """Stub the connector to capture its calls and return an empty DataFrame for reads."""
    calls = {}

    def fake_save(writer, **options):
        calls["save"] = options, writer._df.collect()

    def fake_load(reader, **options):
        calls["load"] = options
        return make_dataframe(spark, CONNECTOR_SCHEMA, [])

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    return calls


def test_bridge_publishes_records_and_reads_their_topics(
    spark, tmp_path, configure, connector_calls
):
    configure("spark.recordflow.broker.servers", SERVERS[0])
    records = [(topic, 1, 0, None, b"v", None, at(0)) for topic in "ab"]
    result_df = broker_bridge(
        spark, write_tables(tmp_path, topic_records=records), group="g"
    )
    options, published_rows = connector_calls["save"]
    assert options["kafka.bootstrap.servers"] == SERVERS[0]
    assert [row[:4] for row in published_rows] == [
        ("a", 1, None, b"v"),
        ("b", 1, None, b"v"),
    ]
    assert sorted(connector_calls["load"]["subscribe"].split(",")) == ["a", "b"]
    assert connector_calls["load"]["kafka.group.id"] == "g" and result_df.count() == 0


def test_bridge_preserves_offset_order_and_forwards_client_options(
    spark, tmp_path, configure, connector_calls
):
    broker_config = {
        "servers": SERVERS[0],
        "retryBackoffMs": 50,
        "client.fetch.min.bytes": 9,
    }
    for name, value in broker_config.items():
        configure(f"spark.recordflow.broker.{name}", value)
    inbox = Inbox(spark, tmp_path / "topic_records.parquet", "topic_records")
    for offset, value in [(2, None), (0, b"first"), (1, b"second")]:
        inbox.land([("t", 0, offset, b"key", value)])
    broker_bridge(spark, str(tmp_path))
    options, published_rows = connector_calls["save"]
    assert [row.value for row in published_rows] == [b"first", b"second", None]
    assert options["kafka.retry.backoff.ms"] == "50"
    assert all(
        call["kafka.fetch.min.bytes"] == "9"
        for call in (options, connector_calls["load"])
    )


def test_publish_can_preserve_offset_order(spark, connector_calls):
    records_df = make_dataframe(
        spark, "topic_records", [("t", 0, n, None, b"%d" % n) for n in (2, 0, 1)]
    )
    Broker(SERVERS).publish(records_df, keep_order=True)
    assert [row.value for row in connector_calls["save"][1]] == [b"0", b"1", b"2"]


def test_subscribe_returns_the_topic_records_schema(spark, connector_calls):
    stream_df = Broker(SERVERS).subscribe(spark, ["t"], start="latest")
    assert connector_calls["load"]["startingOffsets"] == "latest"
    assert stream_df.dtypes == make_dataframe(spark, "topic_records", []).dtypes


def test_stream_writer_uses_the_connector_format(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recordflow.sources.broker.CONNECTOR", "parquet")
    inbox = Inbox(spark, tmp_path / "inbox", "topic_records")
    inbox.land([("t", 2, 0, b"k", b"v")])
    writer = Broker(SERVERS).stream_writer(inbox.stream()).trigger(availableNow=True)
    sink_dir = str(tmp_path / "sink")
    checkpoint_dir = str(tmp_path / "progress")
    writer.start(sink_dir, checkpointLocation=checkpoint_dir).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(sink_dir).drop("headers")) == [
        ("t", 2, b"k", b"v")
    ]
