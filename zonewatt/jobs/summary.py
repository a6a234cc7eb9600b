"""Daily aggregates per zone, kept in sync with the keyed table regardless of which jobs write to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from zonewatt.functions.times import utc_day
from zonewatt.operators.readings import filter_usable_readings
from zonewatt.schemas import POLL_TIME, RECORD_ORDER, build_schema
from zonewatt.sources import files
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.tables import UpsertTable
from zonewatt.workspace import scratch_space

ZONE_DAY_KEY = ["zone", "poll_day"]
SUMMARY_SCHEMA = build_schema(
    zone=StringType(),
    poll_day=DateType(),
    n_readings=LongType(),
    avg_consumption=DoubleType(),
    max_consumption=IntegerType(),
    avg_production=DoubleType(),
    refreshed=BooleanType(),
    checksum=LongType(),
)


def open_summary_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the summary table at `location`. `refreshed` flags the zone-days rewritten since the last full build.

    Each zone-day's `checksum` covers its readings and the positions of their source records.
    """
    return KeyedTable(spark, location, SUMMARY_SCHEMA, ZONE_DAY_KEY)


def build_summary(live_table: UpsertTable, summary_table: KeyedTable) -> None:
    """Rebuild the full summary from the stored readings."""
    summary_table.create()
    summary_table.overwrite(
        _aggregate_by_zone_day(live_table).withColumn("refreshed", F.lit(False))
    )


def refresh_summary(live_table: UpsertTable, summary_table: KeyedTable) -> int:
    """Refresh the zone-days with inserted, updated or deleted readings, and return how many changed.

    Changes are detected by checksum rather than from the topic, so the summary is correct after any sequence of
    streams, repairs, compactions and crashes. This costs one aggregating scan of a few columns, which looking up an
    updated reading by id would also need. The scan is skipped if neither table was written since the last refresh.
    """
    bookmark_path = f"{summary_table.location}/_refreshed"
    source_version = (
        f"{live_table.location} {live_table.version()}"
        if isinstance(live_table, KeyedTable)
        else None
    )
    if (
        source_version
        and files.read_text(summary_table.spark, bookmark_path)
        == f"{source_version} {summary_table.version()}"
    ):
        return 0
    stored_df = summary_table.read().select(
        *ZONE_DAY_KEY, F.col("checksum").alias("stored_checksum")
    )
    changed_df = (
        _aggregate_by_zone_day(live_table)
        .join(stored_df, ZONE_DAY_KEY, "full")
        .filter(~F.equal_null("checksum", "stored_checksum"))
    )
    with scratch_space(summary_table.spark, "touched_days") as scratch:
        changed_df, n_changed = scratch.save_counted(changed_df)
        if n_changed:
            summary_table.apply_changes(
                changed_df.withColumn("refreshed", F.lit(True)),
                delete_if=F.isnull("checksum"),
            )
    files.write_text(
        summary_table.spark,
        bookmark_path,
        f"{source_version} {summary_table.version()}",
    )
    return n_changed


def _aggregate_by_zone_day(live_table: UpsertTable) -> DataFrame:
    stored_df = (
        live_table.read(with_position=True)
        if isinstance(live_table, KeyedTable)
        else live_table.read()
    )
    position_columns = [name for name in RECORD_ORDER if name in stored_df.columns]
    by_zone_day = filter_usable_readings(stored_df).groupBy(
        "zone", utc_day(POLL_TIME).alias("poll_day")
    )
    return by_zone_day.agg(
        F.count("*").alias("n_readings"),
        F.avg("consumption_total").alias("avg_consumption"),
        F.max("consumption_total").alias("max_consumption"),
        F.avg("production_total").alias("avg_production"),
        F.bit_xor(
            F.xxhash64("id", "consumption_total", "production_total", *position_columns)
        ).alias("checksum"),
    )
