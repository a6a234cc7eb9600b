"""Tests for what the Kafka, Cassandra and BigQuery stores pass to their connectors, using a fake data source."""

import pickle
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tests.builders import timestamp_at, make_df, make_reading
from tests.compare import to_sorted_dicts
from zonewatt.schemas import (
    LIVE_SCHEMA,
    POSITION_SCHEMA,
    READING_COLUMNS,
    WAREHOUSE_SCHEMA,
)
from zonewatt.sources.connectors import BigQueryTable, CassandraTable
from zonewatt.sources.subtables import BigQuerySubtables
from zonewatt.sources.topic import KafkaTopic, to_records

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


class FakeDataSource(DataSource, DataSourceReader, DataSourceWriter):
    """Serves one Kafka record and saves options, write mode and rows to the directory set by the `notes` option."""

    def schema(self):
        return KAFKA_SCHEMA

    def reader(self, schema):
        self.note("request", dict(self.options))
        return self

    def read(self, partition):
        yield b"AA", b"{}", "snapshots", 3, 2**33, timestamp_at(), 0, None

    def writer(self, schema, overwrite):
        self.note(
            "request",
            dict(self.options)
            | {"overwrite": overwrite, "schema": schema.simpleString()},
        )
        return self

    def write(self, rows):
        self.note(f"rows-{uuid.uuid4()}", [row.asDict() for row in rows])
        return WriterCommitMessage()

    def note(self, name, content):
        Path(self.options["notes"], name).write_bytes(pickle.dumps(content))


class RecordedCalls:
    """Reads the calls recorded by `FakeDataSource`. Spark lowercases option names before passing them on."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.store_arguments = {
            "options": {"notes": str(folder)},
            "connector": FakeDataSource.name(),
        }

    def request(self, *names):
        recorded = pickle.loads((self.folder / "request").read_bytes())
        return tuple(recorded[name.lower()] for name in names)

    def rows(self):
        return [
            row
            for path in self.folder.glob("rows-*")
            for row in pickle.loads(path.read_bytes())
        ]


@pytest.fixture
def notes(spark, tmp_path):
    spark.dataSource.register(FakeDataSource)
    return RecordedCalls(tmp_path)


def test_kafka_reads_from_earliest_offset_and_optionally_skips_expired_records(
    spark, notes
):
    records_df = KafkaTopic(
        spark, "broker:9092", "snapshots", **notes.store_arguments
    ).read(skip_expired=True)
    position = {"msg_time": timestamp_at(), "msg_partition": 3, "msg_offset": 2**33}
    assert to_sorted_dicts(records_df) == [
        position | {"msg_key": b"AA", "msg_value": b"{}", "msg_headers": None}
    ]
    options = notes.request(
        "kafka.bootstrap.servers", "subscribe", "startingOffsets", "failOnDataLoss"
    )
    assert options == ("broker:9092", "snapshots", "earliest", "false")
    KafkaTopic(
        spark, "broker:9092", "snapshots", **notes.store_arguments
    ).read().count()
    assert notes.request("failOnDataLoss") == ("true",)


def test_kafka_stream_uses_given_starting_offsets():
    mock_spark = Mock()
    KafkaTopic(
        mock_spark, "broker:9092", "snapshots", {"failOnDataLoss": "true"}
    ).stream("latest", "unused")
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_spark.readStream.format().load.call_args.kwargs
    assert (options["startingOffsets"], options["failOnDataLoss"]) == ("latest", "true")


def test_kafka_publish_writes_key_value_and_headers(spark, notes):
    messages_df = spark.createDataFrame(
        [("AA", "{}")], "zone string, message string"
    ).coalesce(1)
    KafkaTopic(spark, "broker:9092", "snapshots", **notes.store_arguments).publish(
        to_records(messages_df), "batch"
    )
    assert notes.request("topic", "overwrite") == ("snapshots", False)
    assert notes.rows() == [{"key": b"AA", "value": b"{}", "headers": []}]


def test_cassandra_upserts_latest_record_per_id_with_publish_time_as_writetime(
    spark, notes
):
    versions = [
        make_reading(
            1, f"v{hour}", msg_time=timestamp_at(hour), msg_partition=0, msg_offset=0
        )
        for hour in (2, 1)
    ]
    readings_df = make_df(spark, versions, StructType([*LIVE_SCHEMA, *POSITION_SCHEMA]))
    CassandraTable(spark, "node", "grid", "readings", **notes.store_arguments).upsert(
        readings_df
    )
    options = notes.request(
        "spark.cassandra.connection.host", "keyspace", "table", "writetime", "overwrite"
    )
    assert options == ("node", "grid", "readings", "write_time", False)
    (written,) = notes.rows()
    assert tuple(written) == (*READING_COLUMNS, "write_time")
    assert (written["zone"], written["write_time"]) == (
        "v2",
        timestamp_at(2).timestamp() * 10**6,
    )


def test_cassandra_creates_keyspace_and_table_if_not_exists():
    mock_spark = Mock()
    CassandraTable(
        mock_spark, "node:9042", "grid", "readings", replication_factor=3
    ).create()
    keyspace_ddl, table_ddl = (call.args[0] for call in mock_spark.sql.call_args_list)
    assert (
        keyspace_ddl.startswith(
            "CREATE DATABASE IF NOT EXISTS cassandra_node_9042.`grid`"
        )
        and "'3'" in keyspace_ddl
    )
    assert table_ddl.startswith("CREATE TABLE IF NOT EXISTS") and table_ddl.endswith(
        "PARTITIONED BY (id)"
    )


def test_bigquery_table_is_created_empty_and_loaded_by_overwrite(spark, notes):
    table = BigQueryTable(spark, "project.grid.readings", **notes.store_arguments)
    table.create()
    assert (
        notes.request("createDisposition", "overwrite") == ("CREATE_IF_NEEDED", False)
        and not notes.rows()
    )
    assert (
        table.overwrite(make_df(spark, [make_reading(1), make_reading(2)], LIVE_SCHEMA))
        == len(notes.rows())
        == 2
    )
    options = notes.request("table", "overwrite", "schema")
    assert options == ("project.grid.readings", True, WAREHOUSE_SCHEMA.simpleString())


def test_bigquery_subtable_is_written_to_warehouse_dataset(spark, notes):
    subtables = BigQuerySubtables(
        BigQueryTable(spark, "project.grid.readings", **notes.store_arguments)
    )
    subtables.replace("peaks", spark.range(1))
    assert notes.request("table", "overwrite") == (
        "project.grid.peaks",
        True,
    ) and notes.rows() == [{"id": 0}]
    assert subtables.main_name == "readings"
