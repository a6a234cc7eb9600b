"""Sessionize polls and incrementally merge them into the stored sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from zonewatt.functions.times import period_number, seconds_between
from zonewatt.schemas import POLL_TIME, build_schema

SESSION_SCHEMA = build_schema(
    zone=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    n_messages=LongType(),
)


def build_poll_intervals(polls: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate polls into one interval per zone and time block of `gap_seconds`.

    No gap within a block can exceed `gap_seconds`, so its polls always belong to the same session.
    """
    by_block = polls.groupBy(
        "zone", period_number(POLL_TIME, gap_seconds).alias("block")
    )
    bounds = F.min(POLL_TIME).alias("session_start"), F.max(POLL_TIME).alias(
        "session_end"
    )
    return by_block.agg(*bounds, F.count("*").alias("n_messages")).drop("block")


def compute_session_changes(
    intervals: DataFrame, stored: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions that new `intervals` create or extend, plus superseded `stored` ones flagged `absorbed`.

    Only stored sessions within `gap_seconds` of the time range of a zone's new intervals are considered. Both
    row counts are bounded by elapsed time rather than by poll volume.
    """
    zone_bounds = intervals.groupBy("zone").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    gap_to_bounds = F.greatest(
        seconds_between("session_end", "first"),
        seconds_between("last", "session_start"),
    )
    candidates = (
        stored.join(zone_bounds, "zone")
        .filter(gap_to_bounds <= gap_seconds)
        .select(*stored.columns, F.lit(False).alias("is_new"))
    )
    zone_window = Window.partitionBy("zone").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        F.isnull("pause") | (F.col("pause") > gap_seconds), F.col("session_start")
    )
    merged = (
        candidates.unionByName(intervals.withColumn("is_new", F.lit(True)))
        .withColumn("pause", seconds_between(previous_end, "session_start"))
        .withColumn("opened", F.max(new_session_start).over(zone_window))
        .groupBy("zone", "opened")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_messages").alias("n_messages"),
            F.bool_or("is_new").alias("changed"),
            F.collect_list(F.when(~F.col("is_new"), F.col("session_start"))).alias(
                "stored_starts"
            ),
        )
    )
    session_starts = F.explode(F.array_union(F.array("opened"), "stored_starts"))
    changes = merged.filter("changed").withColumn("session_start", session_starts)
    return changes.select(
        *SESSION_SCHEMA.names,
        (F.col("session_start") != F.col("opened")).alias("absorbed")
    )
