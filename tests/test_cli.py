"""Tests for the CLI and its configuration, using stores backed by local directories."""

import json

import pytest

from tests.builders import (
    append_parquet_file,
    answer,
    timestamp_at,
    make_api_call,
    make_registry_entry,
    make_message,
    record,
)
from tests.compare import to_sorted_rows
from zonewatt.cli import main
from zonewatt.deployment import (
    LOCATIONS,
    ConfigurationError,
    Deployment,
    read_locations,
)
from zonewatt.schemas import CALL_SCHEMA, FUELS
from zonewatt.sources.connectors import BigQueryTable, CassandraTable
from zonewatt.sources.service import HttpTransport
from zonewatt.sources.topic import KafkaTopic


@pytest.fixture
def config(tmp_path):
    locations = {name: tmp_path / name for name in LOCATIONS} | {
        "service": tmp_path / "calls"
    }
    locations["registry"].write_text(
        json.dumps(
            [make_registry_entry("5", "AA"), make_registry_entry("6", "denied")],
            indent=2,
        )
    )
    append_parquet_file(
        locations["calls"],
        [
            make_api_call(1, "AA", answer(), time=timestamp_at(days=9)),
            make_api_call(2, "denied", {}, 403),
        ],
        CALL_SCHEMA,
    )
    path = tmp_path / "zonewatt.toml"
    path.write_text(
        "".join(f'{name} = "{location}"\n' for name, location in locations.items())
    )
    return str(path)


@pytest.fixture
def zonewatt(spark, config, capsys):
    """Return a function that runs a CLI command with the test config and returns its stdout."""

    def run_command(*args):
        main([*map(str, args), "--config", config])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stores(spark, config):
    return Deployment(spark, read_locations(config))


def test_end_to_end_from_service_to_archive_and_warehouse(zonewatt, stores):
    assert "|403" in zonewatt("poll")
    assert "2024-03-13 00:00:00" in zonewatt("archive")
    assert "|105" in zonewatt("sql", "SELECT zoneid + consumption_total FROM archive")
    zonewatt("live", "--start", "earliest", "--until-drained")
    zonewatt("export")
    assert to_sorted_rows(stores.warehouse().read(), "zone", "zoneid") == [("AA", 5)]
    zonewatt("refresh")
    assert stores.warehouse().read().count() == 2
    assert "never_seen" in zonewatt("report", "zone_freshness")
    assert "|wind" in zonewatt("model", "families")


def test_streaming_and_topic_copy_commands(spark, tmp_path, zonewatt, stores):
    stream_args = ("--start", "earliest", "--until-drained")
    zonewatt("publish-answers", tmp_path / "failed", "--until-drained")
    zonewatt("archive-stream", *stream_args)
    zonewatt("archive-merge", tmp_path / "merged")
    zonewatt("archive-load")
    zonewatt("validate", tmp_path / "checked")
    zonewatt("monitor", "track_latest_readings", tmp_path / "latest", *stream_args)
    for output in (
        "failed",
        "archive",
        "merged",
        "warehouse",
        "checked/records",
        "latest",
    ):
        assert spark.read.parquet(str(tmp_path / output)).count() == 1


def test_keyed_table_maintenance_commands(spark, tmp_path, zonewatt, stores):
    append_parquet_file(
        tmp_path / "topic",
        [
            record(1, make_message(1)),
            record(2, make_message(2, time=timestamp_at(days=9))),
        ],
    )
    stores.live_table().create()
    zonewatt("archive", "--strict-zoneid")
    assert "inserted|2" in zonewatt("restore", tmp_path / "aside")
    assert "repaired|2" in zonewatt("repair-zone-ids")
    zonewatt("compact")
    zonewatt("summary-build", tmp_path / "summary")
    zonewatt("summary-refresh", tmp_path / "summary")
    zonewatt("retain", tmp_path / "retention")
    zonewatt("merge", "--warehouse", f"{tmp_path}/merged#mergeable=true")
    zonewatt("republish", "--topic", tmp_path / "new_topic")
    assert "exchange" in zonewatt("subtables", tmp_path / "subtables")
    for output in ("retention/hourly", "merged", "new_topic", "subtables/production"):
        assert spark.read.parquet(str(tmp_path / output)).count() == 1


def test_user_defined_sql_and_emission_factors(tmp_path, zonewatt):
    zonewatt("refresh")
    (tmp_path / "own.toml").write_text(
        'peaks = "SELECT max(consumption_total) + 1 AS mw FROM warehouse"'
    )
    zonewatt("warehouse-subtables", tmp_path / "own.toml")
    assert "|101" in zonewatt("warehouse-sql", "SELECT mw FROM peaks")
    (tmp_path / "own.toml").write_text('peaks = "SELECT nothing FROM warehouse"')
    with pytest.raises(SystemExit, match="Not rebuilt: peaks"):
        zonewatt("warehouse-subtables", tmp_path / "own.toml")
    (tmp_path / "factors.toml").write_text("".join(f"{fuel} = 2\n" for fuel in FUELS))
    assert "|200.0" in zonewatt("carbon", tmp_path / "factors.toml")


def test_replayed_record_populates_table_change_feed_and_new_column(
    tmp_path, zonewatt, stores
):
    stream_args = ("--start", "earliest", "--until-drained")
    append_parquet_file(
        tmp_path / "topic",
        [record(1, make_message(1, powerProductionBreakdown={"tidal": 41.5}))],
    )
    zonewatt("live", "--feed", tmp_path / "feed", *stream_args)
    zonewatt("export")
    zonewatt("add-fuel", "tidal")
    assert "republished|1" in zonewatt("replay")
    zonewatt("live", "--feed", tmp_path / "feed", *stream_args)
    assert to_sorted_rows(stores.live_table().read(), "prod_tidal") == [(42,)]
    assert "|insert" in zonewatt("changes", tmp_path / "feed")
    zonewatt("monitor", "track_zone_trend", tmp_path / "trend", *stream_args)
    assert "trend/generation=0" in zonewatt("compact", tmp_path / "trend")


def test_saves_named_query_result(spark, tmp_path, zonewatt, sample_dir):
    zonewatt("query", "fuel_mix", sample_dir, "--save", tmp_path / "mix")
    assert spark.read.parquet(str(tmp_path / "mix")).count() > 20


def test_missing_location_is_usage_error(spark, capsys):
    with pytest.raises(SystemExit):
        main(["export"])
    assert "No location is set for live" in capsys.readouterr().err


def test_location_uris_resolve_to_external_services(spark):
    deployment = Deployment(
        spark,
        {
            "service": "https://grid.invalid/latest?unit=MW#connections=2&pause=0.5",
            "topic": "kafka://one:9092,two:9092/snapshots#minPartitions=64",
            "live": "cassandra://node/grid/readings#replication_factor=3",
            "warehouse": "bigquery://project/grid/readings",
        },
    )
    assert deployment.transport() == HttpTransport(
        "https://grid.invalid/latest?unit=MW", connections=2, pause=0.5
    )
    assert deployment.topic() == KafkaTopic(
        spark, "one:9092,two:9092", "snapshots", {"minPartitions": "64"}
    )
    assert deployment.live_table() == CassandraTable(
        spark, "node", "grid", "readings", 3
    )
    assert deployment.warehouse() == BigQueryTable(spark, "project.grid.readings")


def test_invalid_config_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="Expected kafka://<servers>/<topic>"):
        Deployment(spark, {"topic": "kafka://broker"}).topic()
    (tmp_path / "typo.toml").write_text('topik = "folder"')
    with pytest.raises(ConfigurationError, match="topik"):
        read_locations(str(tmp_path / "typo.toml"))
