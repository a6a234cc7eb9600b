"""Jobs that load, repair and reconcile the archive, the keyed table and the warehouse."""

import sys
from contextlib import redirect_stdout
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.jobs.archive import (
    PREVIEW_ROWS,
    load_archive,
    merge_archive,
    query_archive,
    rebuild_archive,
    show_preview,
)
from zonewatt.jobs.change_feed import ChangeFeedTable
from zonewatt.jobs.quarantine import original_position, replay_quarantine
from zonewatt.jobs.repair import repair_zone_ids, restore_from_archive
from zonewatt.jobs.retention import apply_retention, read_tiered_history
from zonewatt.jobs.subtables import compute_control_totals, save_subtables
from zonewatt.jobs.summary import build_summary, refresh_summary, open_summary_table
from zonewatt.jobs.warehouse import export_to_warehouse, merge_into_warehouse
from zonewatt.jobs.warehouse_sql import build_subtables, query_warehouse
from zonewatt.operators.messages import (
    validate_messages,
    decode_record_value,
    get_rejected_messages,
    get_valid_messages,
)
from zonewatt.plans.dataset import Dataset, Sandbox
from zonewatt.reports.delivery import reconcile_store_ids
from zonewatt.schemas import POLL_TIME, READING_COLUMNS, RECORD_ID, WAREHOUSE_SCHEMA
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.subtables import Subtables
from zonewatt.sources.tables import Table
from zonewatt.workspace import materialize

# Examples of user-supplied queries.
HOURLY_SUBTABLES = {
    "zone_hours": """
        SELECT * EXCEPT (place) FROM (
            SELECT *, row_number() OVER (PARTITION BY zone, hour_start ORDER BY getdatadatetime DESC, id DESC) AS place
            FROM (
                SELECT *, timestamp_seconds(floor(unix_seconds(getdatadatetime) / 3600) * 3600) AS hour_start
                FROM warehouse WHERE trim(zone) <> '' AND getdatadatetime IS NOT NULL
            )
        ) WHERE place = 1
    """,
    "system_hours": """
        SELECT hour_start, count(*) AS n_zones,
               sum(zeroifnull(consumption_total)) AS consumption_mw, sum(zeroifnull(production_total)) AS production_mw,
               sum(zeroifnull(import_total)) AS import_mw, sum(zeroifnull(export_total)) AS export_mw
        FROM zone_hours GROUP BY hour_start
    """,
}
HOURS_BY_ZONE_SQL = """
    SELECT * FROM (SELECT zone, count(*) AS n_polls FROM warehouse GROUP BY zone)
    JOIN (SELECT zone, count(*) AS n_hours, max(consumption_total) AS peak_mw FROM zone_hours GROUP BY zone)
    USING (zone)
"""


def archive_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the archive with the flattened topic, print a preview to stderr and return the full archive."""
    sandbox = Sandbox(spark, data_dir)
    archive = rebuild_archive(sandbox.data.topic(), sandbox.copy_archive())
    with redirect_stdout(sys.stderr):
        show_preview(archive)
    return archive


def archive_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str | None = None, preview: bool = False
) -> DataFrame:
    """Run `sql` against the `archive` view, selecting everything by default. `preview` limits output to 20 rows."""
    result = query_archive(
        spark, Dataset(spark, data_dir).path("archive_readings"), sql
    )
    return result.limit(PREVIEW_ROWS) if preview else result


def archive_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a new table with the warehouse schema, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.new_warehouse()
    load_archive(spark, sandbox.data.path("archive_readings"), table)
    return table.read()


def archive_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic and the existing archive into a new archive, and return it."""
    sandbox = Sandbox(spark, data_dir)
    return merge_archive(
        sandbox.data.topic(),
        sandbox.data.path("archive_readings"),
        sandbox.path("merged_archive"),
    )


def warehouse_full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stale warehouse with the keyed table, and return the warehouse."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.copy_warehouse()
    export_to_warehouse(sandbox.data.live(), warehouse)
    return warehouse.read()


def warehouse_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the keyed table into the stale warehouse, and return the applied changes."""
    sandbox = Sandbox(spark, data_dir)
    stale_path = sandbox.data.path("warehouse_readings")
    warehouse = KeyedTable(
        spark, sandbox.path("warehouse"), WAREHOUSE_SCHEMA, ["id"], history=stale_path
    )
    changes = merge_into_warehouse(sandbox.data.live(), warehouse).changes
    return changes.select("id", "action", "zone", POLL_TIME, "changed_columns")


def zoneid_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing zone ids from the registry, and return every stored reading's old and new zone id."""
    sandbox = Sandbox(spark, data_dir)
    live = sandbox.copy_live_table()
    repairs = repair_zone_ids(live, sandbox.data.registry())
    old_zoneid = (
        F.when(F.isnull("action"), F.col("zoneid"))
        .otherwise(F.col("old_zoneid"))
        .alias("old_zoneid")
    )
    action = F.coalesce("action", F.lit("kept")).alias("action")
    return (
        live.read()
        .join(repairs, "id", "left")
        .select("id", "zone", old_zoneid, "zoneid", action)
    )


def live_backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived readings missing from the keyed table, and return the outcome for each."""
    sandbox = Sandbox(spark, data_dir)
    return restore_from_archive(
        sandbox.copy_live_table(), sandbox.data.archive(), sandbox.path("set_aside")
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, upsert the topic into the keyed table, and return the refreshed summary."""
    sandbox = Sandbox(spark, data_dir)
    live = sandbox.copy_live_table()
    summary = open_summary_table(spark, sandbox.path("daily_summary"))
    build_summary(live, summary)
    live.upsert(sandbox.data.messages())
    refresh_summary(live, summary)
    return summary.read().drop("checksum")


def keyed_table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the keyed table, and return the change feed with pre- and post-images."""
    sandbox = Sandbox(spark, data_dir)
    live = ChangeFeedTable(sandbox.copy_live_table(), sandbox.path("feed"))
    live.upsert(sandbox.data.messages())
    return live.changes().select(
        *RECORD_ID, "msg_time", "change_type", *READING_COLUMNS
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and replay invalid records, and return each record's outcome and any republished message."""
    sandbox = Sandbox(spark, data_dir)
    topic = replace(sandbox.new_topic(), history=sandbox.data.path("topic_records"))
    sandbox.quarantine.write(
        get_rejected_messages(validate_messages(topic.read())), "retained"
    )
    outcomes = replay_quarantine(sandbox.quarantine, topic)
    appended = get_valid_messages(replace(topic, history=None).read())
    republished = appended.withColumn("origin", original_position()).select(
        "origin.msg_partition",
        "origin.msg_offset",
        *READING_COLUMNS,
        decode_record_value().alias("message"),
    )
    return outcomes.join(republished, list(RECORD_ID), "left")


def warehouse_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = HOURS_BY_ZONE_SQL
) -> DataFrame:
    """Run `sql` against `warehouse` and its saved subtable `zone_hours`; by default, count polls and hours per zone."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.copy_warehouse()
    subtables = sandbox.deployment().subtables()
    _build_subtables_or_raise(
        warehouse, subtables, {"zone_hours": HOURLY_SUBTABLES["zone_hours"]}
    )
    return query_warehouse(warehouse, subtables, sql)


def warehouse_custom_subtables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly subtables before and after a warehouse reload, and return `system_hours` from both builds."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.copy_warehouse()
    subtables = sandbox.deployment().subtables()
    _build_subtables_or_raise(warehouse, subtables, HOURLY_SUBTABLES)
    first_build = materialize(
        query_warehouse(
            warehouse, subtables, "SELECT 1 AS build_no, * FROM system_hours"
        ),
        "build",
    )
    export_to_warehouse(sandbox.data.live(), warehouse)
    _build_subtables_or_raise(warehouse, subtables, HOURLY_SUBTABLES)
    return first_build.union(
        query_warehouse(
            warehouse, subtables, "SELECT 2 AS build_no, * FROM system_hours"
        )
    )


def retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to the keyed table, and return the remaining raw readings and hourly means."""
    sandbox = Sandbox(spark, data_dir)
    live = sandbox.copy_live_table()
    apply_retention(live, sandbox.path("retention"))
    return read_tiered_history(live, sandbox.path("retention"))


def derived_subtables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the consumption, production and exchange subtables, and return their control totals per zone."""
    sandbox = Sandbox(spark, data_dir)
    return compute_control_totals(
        save_subtables(sandbox.data.readings(), sandbox.folder)
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reading ids across the topic, archive, keyed table and warehouse, by day."""
    dataset = Dataset(spark, data_dir)
    return reconcile_store_ids(
        dataset.messages(), dataset.archive(), dataset.live(), dataset.warehouse()
    )


def _build_subtables_or_raise(
    warehouse: Table, subtables: Subtables, queries: dict[str, str]
) -> None:
    if errors := build_subtables(warehouse, subtables, queries):
        raise RuntimeError(f"Subtables failed: {errors}")
