"""Tests for batch job outputs, including failure recovery and idempotency."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    append_parquet_file,
    answer,
    timestamp_at,
    make_api_call,
    make_registry_entry,
    make_df,
    make_message,
    format_poll_time,
    make_reading,
    record,
    make_uuid,
    write_dataset,
)
from tests.compare import assert_results_equal, to_sorted_dicts, to_sorted_rows
from zonewatt.jobs.archive import (
    load_archive,
    merge_archive,
    query_archive,
    rebuild_archive,
)
from zonewatt.jobs.change_feed import ChangeFeedTable
from zonewatt.jobs.migration import add_fuel
from zonewatt.jobs.refresh import refresh_warehouse
from zonewatt.jobs.repair import repair_zone_ids, restore_from_archive
from zonewatt.jobs.retention import apply_retention, read_tiered_history
from zonewatt.jobs.subtables import save_subtables
from zonewatt.jobs.summary import build_summary, refresh_summary, open_summary_table
from zonewatt.jobs.topic import split_by_validity
from zonewatt.jobs.warehouse import export_to_warehouse
from zonewatt.jobs.warehouse_sql import build_subtables, query_warehouse
from zonewatt.operators.messages import get_valid_messages
from zonewatt.plans.dataset import Sandbox
from zonewatt.plans.stores import archive_adhoc_sql
from zonewatt.schemas import (
    ARCHIVE_SCHEMA,
    LIVE_SCHEMA,
    POLL_TIME,
    RECORD_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import FileTopic
from zonewatt.streaming.live import upsert_live_readings


@pytest.fixture
def sandbox(spark, tmp_path):
    return lambda **tables: Sandbox(spark, write_dataset(tmp_path, **tables))


def patch_to_fail(target, method):
    return patch.object(target, method, side_effect=OSError("made-up outage"))


def test_rebuild_archive_keeps_only_records_retained_in_topic(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    archive_path = str(tmp_path / "archive")
    expiring_file = append_parquet_file(
        tmp_path / "topic", [record(1, make_message(1, "expired"))]
    )
    append_parquet_file(
        tmp_path / "topic", [record(2, make_message(2)), record(3, make_message(2))]
    )
    assert rebuild_archive(topic, archive_path).count() == 3
    expiring_file.unlink()
    assert to_sorted_rows(rebuild_archive(topic, archive_path), "zone") == [
        ("AA",),
        ("AA",),
    ]
    assert to_sorted_rows(
        query_archive(
            spark, archive_path, "SELECT sum(cons_wind) FROM dump", view="dump"
        )
    ) == [(80,)]


def test_preview_is_limited_to_twenty_rows(spark, sample_dir):
    assert (
        archive_adhoc_sql(
            spark, sample_dir, "SELECT zone FROM archive", preview=True
        ).count()
        == 20
    )


def test_merge_archive_adds_no_rows_on_rerun_and_never_overwrites(sandbox):
    env = sandbox(
        archive_readings=[make_reading(1, time=None)] * 2,
        topic_records=[record(1, make_message(2))],
    )
    source_path = env.data.path("archive_readings")
    assert to_sorted_rows(
        merge_archive(env.data.topic(), source_path, env.path("once")), "origin"
    ) == [("archive",), ("topic",)]
    remerged_df = merge_archive(env.data.topic(), env.path("once"), env.path("twice"))
    assert to_sorted_rows(remerged_df, "origin") == [("archive",), ("both",)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        merge_archive(env.data.topic(), env.path("once"), env.path("once"))


def test_load_archive_matches_columns_by_name_and_counts_failed_casts(spark, sandbox):
    env = sandbox()
    rows = [
        make_reading(1, time="soon", cons_wind=5),
        make_reading(2, time=None, id="17"),
        make_reading(3, time="", id=None),
    ]
    make_df(spark, rows, ARCHIVE_SCHEMA).select(
        *reversed(ARCHIVE_SCHEMA.names)
    ).write.parquet(env.path("archive"))
    warehouse = env.new_warehouse()
    assert load_archive(spark, env.path("archive"), warehouse) == (
        3,
        {"id": 1, POLL_TIME: 2},
    )
    assert to_sorted_rows(warehouse.read(), "id", "cons_wind") == [
        (None, 0),
        (None, 0),
        (make_uuid(1), 5),
    ]


def test_quarantine_preserves_raw_bytes(sandbox):
    env = sandbox(
        topic_records=[
            record(1, make_message(1)),
            record(2, b"\x8b\xad"),
            record(3, None),
        ]
    )
    split_by_validity(env.data.topic(), env.path("checked"))
    valid_df, quarantine_df = split_by_validity(env.data.topic(), env.path("checked"))
    assert to_sorted_rows(valid_df, "msg_offset", "powerImportTotal") == [(1, 8)]
    rejected_rows = to_sorted_rows(quarantine_df, "msg_offset", "msg_value", "reason")
    assert rejected_rows == [(2, b"\x8b\xad", "unparseable"), (3, None, "unparseable")]


def test_daily_refresh_skips_downstream_stages_after_failure(sandbox):
    env = sandbox(
        zone_registry=[make_registry_entry("1", "AA")],
        api_responses=[make_api_call(1, "AA", answer())],
        warehouse_readings=[make_reading(9, "old")],
    )
    env.copy_registry()
    warehouse = env.copy_warehouse()
    deployment = env.deployment()
    with patch_to_fail(KeyedTable, "upsert"), pytest.raises(
        Exception, match="made-up outage"
    ):
        refresh_warehouse(deployment)
    assert to_sorted_rows(warehouse.read(), "zone") == [("old",)]
    assert refresh_warehouse(deployment).rows_loaded == 2
    assert to_sorted_rows(warehouse.read(), "zone") == [("AA",), ("AA",)]


def test_repair_zone_ids_leaves_other_columns_unchanged(sandbox):
    existing_rows = [
        make_reading(1, zoneid=0, cons_gas=None),
        make_reading(2, zoneid=4),
        make_reading(3, "BB", zoneid=None),
    ]
    env = sandbox(
        live_readings=existing_rows,
        zone_registry=[make_registry_entry("10", "AA"), make_registry_entry("9", "AA")],
    )
    live_table = env.copy_live_table()
    assert to_sorted_rows(
        repair_zone_ids(live_table, env.data.registry()), "action"
    ) == [("repaired",), ("unresolved",)]
    assert to_sorted_dicts(live_table.read()) == [
        existing_rows[0] | {"zoneid": 9},
        *existing_rows[1:],
    ]


def test_restore_deduplicates_and_quarantines_conflicting_or_invalid_rows(
    spark, sandbox
):
    poll_time = format_poll_time(timestamp_at())
    archived_rows = [
        make_reading(1, "differs", poll_time),
        make_reading(2, time=poll_time),
        make_reading(2, time=poll_time, id=make_uuid(2).upper()),
    ]
    archived_rows += [
        make_reading(3, time=poll_time),
        make_reading(3, time=poll_time, cons_oil=1),
        make_reading(4, " ", poll_time),
        make_reading(5, time=""),
    ]
    env = sandbox(live_readings=[make_reading(1)], archive_readings=archived_rows)
    live_table = env.copy_live_table()
    first_run_df = restore_from_archive(live_table, env.data.archive(), env.folder)
    assert to_sorted_rows(first_run_df, "action", "n_copies") == [
        ("conflict", 2),
        ("inserted", 2),
    ]
    assert to_sorted_rows(
        restore_from_archive(live_table, env.data.archive(), env.folder), "action"
    ) == [("conflict",)]
    assert to_sorted_dicts(live_table.read()) == [make_reading(1), make_reading(2)]
    reasons = [
        reason
        for _, reason in to_sorted_rows(
            spark.read.parquet(env.path("set_aside")), "id", "reason"
        )
    ]
    assert reasons == ["conflict", "conflict", "missing_zone", "bad_time"]


def test_retention_counts_each_reading_once_after_crash_and_late_data(spark, sandbox):
    expired_rows = [
        make_reading(1, time=timestamp_at(minutes=5), import_total=10),
        make_reading(2, time=timestamp_at(minutes=9), import_total=20),
    ]
    env = sandbox(
        live_readings=[
            *expired_rows,
            make_reading(3, time=timestamp_at(days=1)),
            make_reading(4, time=timestamp_at(days=7)),
            make_reading(5, None),
        ]
    )
    live_table = env.copy_live_table()
    location = env.path("retention")
    with patch_to_fail(live_table, "overwrite"), pytest.raises(OSError):
        apply_retention(live_table, location)
    assert live_table.read().count() == 5
    apply_retention(live_table, location)
    live_table.upsert(
        make_df(
            spark,
            [make_reading(6, time=timestamp_at(minutes=59), import_total=60)],
            LIVE_SCHEMA,
        )
    )
    apply_retention(live_table, location)
    history = to_sorted_rows(
        read_tiered_history(live_table, location),
        "tier",
        "period_start",
        "n_readings",
        "import_mw",
    )
    assert history == [
        ("hourly", timestamp_at(), 3, 30),
        ("raw", timestamp_at(days=1), 1, 0),
        ("raw", timestamp_at(days=7), 1, 0),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{location}/set_aside"), "id") == [
        (make_uuid(5),)
    ]


def test_summary_refresh_writes_only_changed_days_and_recovers_from_crash(
    spark, sandbox
):
    existing_rows = [
        make_reading(1, "emptied"),
        make_reading(2, "untouched", consumption_total=7),
    ]
    env = sandbox(
        live_readings=existing_rows,
        topic_records=[record(1, make_message(1, "moved here"))],
    )
    live_table = env.copy_live_table()
    summary = open_summary_table(spark, env.path("summary"))
    build_summary(live_table, summary)
    upsert_live_readings(env.data.topic(), live_table, env.quarantine, env.drain)
    with patch_to_fail(summary, "apply_changes"), pytest.raises(OSError):
        refresh_summary(live_table, summary)
    assert refresh_summary(live_table, summary) == 2
    daily_rows = to_sorted_rows(
        summary.read(), "zone", "n_readings", "max_consumption", "refreshed"
    )
    assert daily_rows == [("moved here", 1, 100, True), ("untouched", 1, 7, False)]
    assert spark.table(f"{summary.name}_log").filter("zone = 'untouched'").count() == 1
    with patch_to_fail(live_table, "read"):
        assert refresh_summary(live_table, summary) == 0
    live_table.compact()
    assert refresh_summary(live_table, summary) == 0 and summary.version() == (1, 1)


def test_incremental_summary_matches_full_rebuild_after_interleaved_writes_and_refreshes(
    spark, sandbox
):
    env = sandbox(live_readings=[make_reading(reading_id) for reading_id in range(6)])
    rng = Random(0)
    live_table = env.copy_live_table()
    summary = open_summary_table(spark, env.path("summary"))
    build_summary(live_table, summary)
    for step, action in enumerate(
        ["refresh", "nothing", "compact", "refresh", "refresh"]
    ):
        messages = [
            make_message(
                rng.randrange(9), rng.choice("AB"), timestamp_at(days=rng.randrange(3))
            )
            for _ in range(4)
        ]
        records = [
            record(9 * step + i, message, timestamp_at(rng.randrange(99)))
            for i, message in enumerate(messages)
        ]
        live_table.upsert(get_valid_messages(make_df(spark, records, RECORD_SCHEMA)))
        if action == "compact":
            live_table.compact()
        if action == "refresh":
            refresh_summary(live_table, summary)
    rebuilt_summary = open_summary_table(spark, env.path("rebuilt"))
    build_summary(live_table, rebuilt_summary)
    assert_results_equal(
        summary.read().drop("refreshed"), rebuilt_summary.read().drop("refreshed")
    )


def test_subtables_are_overwritten_and_partitioned_by_zone_at_high_cardinality(
    spark, tmp_path, capsys
):
    def save_wind_subtable(*zones):
        readings_df = make_df(
            spark,
            [make_reading(reading_id, zone) for reading_id, zone in enumerate(zones)],
            LIVE_SCHEMA,
        )
        return save_subtables(
            readings_df,
            str(tmp_path),
            {"wind": "SELECT zone, prod_wind FROM {readings}"},
        )["wind"]

    save_wind_subtable("gone")
    zones = ["007", "AA ", "AA", "aa", "a/ö=", "%41", *(f"Z{n}" for n in range(120))]
    subtable_df = save_wind_subtable(*zones)
    assert to_sorted_rows(subtable_df, "zone") == [(zone,) for zone in sorted(zones)]
    assert to_sorted_rows(subtable_df.filter("zone = 'a/ö='"), "zone") == [("a/ö=",)]
    subtable_df.filter("zone = 'AA '").explain()
    assert "PartitionFilters: [isnotnull(zone#" in capsys.readouterr().out


def test_user_subtables_are_rebuilt_by_name_and_unchanged_on_query_failure(
    spark, sandbox
):
    env = sandbox(
        warehouse_readings=[make_reading(1)],
        live_readings=[make_reading(2, "BB"), make_reading(3, "BB")],
    )
    warehouse = env.copy_warehouse()
    subtables = env.deployment().subtables()
    queries = {
        "zones": "SELECT zone FROM warehouse",
        "sizes": "SELECT count(*) AS n FROM zones",
    }
    assert build_subtables(warehouse, subtables, queries) == {}
    export_to_warehouse(env.data.live(), warehouse)
    failing_queries = {
        "sizes": "SELECT 1 / (count(*) - 2) AS n FROM zones",
        "wipe": f"DROP TABLE {warehouse.name}",
    }
    errors = build_subtables(
        warehouse,
        subtables,
        {"zones": "SELECT id, zone FROM warehouse"} | failing_queries,
    )
    assert list(errors) == ["sizes", "wipe"] and "DIVIDE_BY_ZERO" in errors["sizes"]
    result_df = query_warehouse(
        warehouse,
        subtables,
        "SELECT zones.zone, n FROM warehouse JOIN zones USING (id), sizes;",
    )
    assert to_sorted_rows(result_df) == [("BB", 1)] * 2
    assert spark.table(warehouse.name.replace(".warehouse", ".zones")).columns == [
        "id",
        "zone",
    ]
    for name in ("warehouse", "WAREHOUSE", "../warehouse"):
        with pytest.raises(ValueError, match="other than the warehouse's"):
            build_subtables(warehouse, subtables, {name: "SELECT 1"})


def test_change_feed_records_each_change_once_and_resumes_from_position(spark, sandbox):
    env = sandbox(live_readings=[make_reading(1, "stored", cons_gas=None)])
    live_table = ChangeFeedTable(env.copy_live_table(), env.path("feed"))

    def upsert(*changes):
        records = [
            record(offset, make_message(message_id, zone))
            for offset, message_id, zone in changes
        ]
        live_table.upsert(get_valid_messages(make_df(spark, records, RECORD_SCHEMA)))

    first_batch = [
        (1, 1, "A"),
        (2, 1, "A"),
        (3, 1, "B"),
        (4, 1, "A"),
        (5, 2, "new"),
        (8, 2, "new"),
    ]
    with patch_to_fail(live_table.table, "upsert"), pytest.raises(OSError):
        upsert(*first_batch)
    assert to_sorted_rows(live_table.changes()) == []
    upsert(*first_batch)
    updates = [(1, "A", "stored"), (3, "B", "A"), (4, "A", "B")]
    expected = [
        row
        for offset, new_zone, old_zone in updates
        for row in [
            (offset, "update_after", new_zone),
            (offset, "update_before", old_zone),
        ]
    ]
    assert to_sorted_rows(
        live_table.changes(), "msg_offset", "change_type", "zone"
    ) == [*expected, (5, "insert", "new")]
    last_position = max(to_sorted_rows(live_table.changes(), "feed_position"))[0]
    upsert(*first_batch, (7, 2, "overtaken"), (0, 3, "late"))
    assert to_sorted_rows(
        live_table.changes(after=last_position), "change_type", "zone"
    ) == [("insert", "late")]
    assert to_sorted_rows(live_table.read(), "zone") == [("A",), ("late",), ("new",)]


def test_add_fuel_backfills_once_and_persists_schema_change(spark, sandbox):
    battery_fields = {"powerProductionBreakdown": {"battery discharge": 7}}
    env = sandbox(
        live_readings=[make_reading(2)],
        topic_records=[record(1, make_message(1, **battery_fields))],
    )
    live_table = env.copy_live_table()
    warehouse = env.copy_warehouse()
    upsert_live_readings(env.data.topic(), live_table, env.quarantine, env.drain)
    export_to_warehouse(live_table.read(), warehouse)
    assert [
        add_fuel("battery discharge", env.data.topic(), live_table, warehouse)
        for _ in range(2)
    ] == [1, 0]
    added_columns = ("cons_battery__discharge", "prod_battery__discharge")
    assert to_sorted_rows(warehouse.read(), *added_columns) == [(None, None)] * 2
    spark.sql(f"DROP TABLE {warehouse.name}")
    export_to_warehouse(
        KeyedTable.open(spark, live_table.location).read(), env.new_warehouse()
    )
    assert to_sorted_rows(env.new_warehouse().read(), *added_columns) == [
        (None, None),
        (0, 7),
    ]
    with pytest.raises(ValueError, match="lower-case words"):
        add_fuel("x'] AS y", env.data.topic(), live_table, warehouse)
