"""Streaming jobs that keep a result table up to date. Late messages are never dropped.

Each job pre-aggregates before the shuffle and writes only the rows changed by a micro-batch. The output tables
are compacted automatically, like every `KeyedTable`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from zonewatt.functions.power import fuel_sum, percentage, trend_aggregates
from zonewatt.functions.times import HOUR, period_start
from zonewatt.operators.messages import get_valid_messages
from zonewatt.operators.polls import with_registered_id
from zonewatt.operators.sessions import (
    SESSION_SCHEMA,
    build_poll_intervals,
    compute_session_changes,
)
from zonewatt.schemas import (
    CONSUMPTION,
    FOSSIL_FREE,
    LIVE_SCHEMA,
    MEASURES,
    POLL_ORDER,
    POLL_TIME,
    RENEWABLE,
    extend_schema,
)
from zonewatt.sources import files
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import Topic
from zonewatt.streaming.run import StreamingJob, StreamRun
from zonewatt.workspace import cached


def track_zone_trend(topic: Topic, location: str, run: StreamRun) -> StreamingJob:
    """Maintain hourly consumption and production per zone. A late message updates the hour it belongs to."""
    hour_start = period_start(POLL_TIME, HOUR).alias("hour_start")
    trend = (
        get_valid_messages(run.subscribe(topic))
        .groupBy("zone", hour_start)
        .agg(*trend_aggregates())
    )
    return _upsert_updates(trend, ["zone", "hour_start"], location, run)


def track_clean_share(
    topic: Topic, location: str, run: StreamRun, hours: int = 6
) -> StreamingJob:
    """Maintain each zone's renewable and fossil-free consumption shares over windows of `hours`, sliding hourly."""
    consumption = get_valid_messages(run.subscribe(topic)).select(
        "zone",
        POLL_TIME,
        fuel_sum(CONSUMPTION, RENEWABLE).alias("renewable"),
        fuel_sum(CONSUMPTION, FOSSIL_FREE).alias("fossil_free"),
        fuel_sum(CONSUMPTION).alias("all_fuels"),
    )
    window_start = F.window(POLL_TIME, f"{hours} hours", "1 hour")["start"].alias(
        "window_start"
    )
    shares = consumption.groupBy("zone", window_start).agg(
        F.count("*").alias("n_readings"),
        percentage(F.sum("renewable"), F.sum("all_fuels")).alias("renewable_pct"),
        percentage(F.sum("fossil_free"), F.sum("all_fuels")).alias("fossil_free_pct"),
    )
    return _upsert_updates(shares, ["zone", "window_start"], location, run)


def track_latest_readings(
    topic: Topic, registry: DataFrame, location: str, run: StreamRun
) -> StreamingJob:
    """Maintain each zone's most recently polled reading and its registered id. State holds one row per zone."""
    table = KeyedTable(
        topic.spark,
        location,
        extend_schema(LIVE_SCHEMA, registered_id=IntegerType()),
        ["zone"],
    )
    table.create()
    latest_readings = (
        get_valid_messages(run.subscribe(topic))
        .groupBy("zone")
        .agg(F.max(F.struct(*POLL_ORDER, "zoneid", *MEASURES)).alias("last"))
        .select("zone", "last.*")
    )
    query = run.for_each_batch(
        latest_readings,
        lambda df, _: table.upsert(with_registered_id(df, registry)),
        "update",
    )
    return StreamingJob(table, query)


def track_poll_sessions(
    topic: Topic, location: str, run: StreamRun, silence: int = 2 * HOUR
) -> StreamingJob:
    """Sessionize each zone's polls, starting a new session after a gap longer than `silence` seconds.

    The table is the job's only state, so it must be kept together with its checkpoint. Each batch is reduced to
    intervals, which are merged with only the affected stored sessions. A late message can merge two sessions,
    which deletes a row.
    """
    table = KeyedTable(topic.spark, location, SESSION_SCHEMA, ["zone", "session_start"])
    table.create()
    changes_path = f"{run.checkpoint}/planned_changes"

    def write_batch(polls: DataFrame, batch_name: str) -> None:
        # Merging twice would double-count, so a retried batch applies the changes saved by its first attempt.
        if files.read_text(topic.spark, f"{changes_path}/_batch") != batch_name:
            with cached(build_poll_intervals(polls, silence)) as intervals:
                files.write_parquet_folder(
                    compute_session_changes(intervals, table.read(), silence),
                    changes_path,
                )
            files.write_text(topic.spark, f"{changes_path}/_batch", batch_name)
        table.apply_changes(
            topic.spark.read.parquet(changes_path), delete_if=F.col("absorbed")
        )

    return StreamingJob(
        table,
        run.for_each_batch(
            get_valid_messages(run.subscribe(topic)).select("zone", POLL_TIME),
            write_batch,
        ),
    )


def _upsert_updates(
    aggregates: DataFrame, key: Sequence[str], location: str, run: StreamRun
) -> StreamingJob:
    table = KeyedTable(aggregates.sparkSession, location, aggregates.schema, key)
    table.create()
    return StreamingJob(
        table, run.for_each_batch(aggregates, lambda df, _: table.upsert(df), "update")
    )
