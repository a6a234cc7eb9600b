"""Repair the keyed table using the registry and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.text import is_filled
from zonewatt.operators.conform import archive_casts, conform_to_schema
from zonewatt.operators.polls import with_registered_id
from zonewatt.operators.readings import is_usable
from zonewatt.schemas import ARCHIVE_SCHEMA, POLL_TIME, READING_COLUMNS
from zonewatt.sources.tables import UpsertTable
from zonewatt.workspace import materialize


def repair_zone_ids(live_table: UpsertTable, registry_df: DataFrame) -> DataFrame:
    """Backfill missing zone ids (0 or null) by looking up each reading's zone in the registry.

    Only repaired rows are written. Returns `id`, `old_zoneid` and `action` for each reading with a missing
    zone id. The action is `repaired`, or `unresolved` if the zone has no registered id.
    """
    missing_zoneid_df = live_table.read().filter(
        F.isnull("zoneid") | (F.col("zoneid") == 0)
    )
    enriched_df = materialize(
        with_registered_id(missing_zoneid_df, registry_df), "lost_zone_ids"
    )
    is_resolved = F.isnotnull("registered_id")
    live_table.upsert(
        enriched_df.filter(is_resolved).withColumn("zoneid", F.col("registered_id"))
    )
    action = F.when(is_resolved, "repaired").otherwise("unresolved")
    return enriched_df.select(
        "id", F.col("zoneid").alias("old_zoneid"), action.alias("action")
    )


def restore_from_archive(
    live_table: UpsertTable, archive_df: DataFrame, location: str
) -> DataFrame:
    """Insert archived readings that are missing from `live_table`, leaving existing rows unchanged.

    Returns one row per missing id, with its `n_copies` in the archive and an `action`: `inserted`, with the
    reading, or `conflict` if the duplicates differ. Conflicting and invalid archive rows are written to
    `<location>/set_aside` with a rejection `reason`.
    """
    reading = F.struct(*(column for column in READING_COLUMNS if column != "id"))
    duplicates_match = F.min(reading) == F.max(reading)
    missing_df = materialize(
        archive_df.withColumns(archive_casts())
        .filter(F.isnotnull("id") & is_usable())
        .groupBy("id")
        .agg(
            F.when(duplicates_match, "inserted").otherwise("conflict").alias("action"),
            F.count("*").alias("n_copies"),
            F.when(duplicates_match, F.min(reading)).alias("reading"),
        )
        # Use a left join and filter: Spark may push an anti join below the aggregation and shuffle every duplicate.
        .join(live_table.read().select("id", F.lit(True).alias("stored")), "id", "left")
        .filter(F.isnull("stored"))
        .select("action", "n_copies", "id", "reading.*"),
        "missing_readings",
    )
    conflicts_df = missing_df.filter(F.col("action") == "conflict")
    _find_rejected_rows(archive_df, conflicts_df).write.mode("overwrite").parquet(
        f"{location}/set_aside"
    )
    live_table.upsert(missing_df.filter(F.col("action") == "inserted"))
    return missing_df


def _find_rejected_rows(archive_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    """Return invalid and conflicting rows with a `reason`. Invalid rows bypass the join to avoid null-key skew."""
    casts = archive_casts()
    reason = (
        F.when(casts["id"].isNull(), "bad_id")
        .when(~is_filled("zone"), "missing_zone")
        .when(casts[POLL_TIME].isNull(), "bad_time")
    )
    validated_df = conform_to_schema(archive_df, ARCHIVE_SCHEMA).withColumn(
        "reason", reason
    )
    conflicting_rows_df = validated_df.filter(F.isnull("reason")).join(
        conflicts_df.select(F.col("id").alias("conflict_id")),
        casts["id"] == F.col("conflict_id"),
        "left_semi",
    )
    return validated_df.filter(F.isnotnull("reason")).union(
        conflicting_rows_df.withColumn("reason", F.lit("conflict"))
    )
