"""Streaming jobs that run until the topic is drained. Each returns its final output."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.plans.dataset import Sandbox
from zonewatt.streaming.closed_hours import emit_closed_hours
from zonewatt.streaming.current import (
    track_clean_share,
    track_latest_readings,
    track_poll_sessions,
    track_zone_trend,
)
from zonewatt.streaming.findings import (
    emit_border_disagreements,
    emit_load_alerts,
    emit_new_snapshots,
)
from zonewatt.streaming.live import append_to_archive, upsert_live_readings


def live_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's valid messages into the keyed table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    live = sandbox.copy_live_table()
    upsert_live_readings(sandbox.data.topic(), live, sandbox.quarantine, sandbox.drain)
    return live.read()


def archive_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream to a new archive, one row per record."""
    sandbox = Sandbox(spark, data_dir)
    return append_to_archive(
        sandbox.data.topic(), sandbox.path("archive"), sandbox.drain
    ).output.read()


def stream_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly aggregates per zone, updating them as late messages arrive."""
    sandbox = Sandbox(spark, data_dir)
    return track_zone_trend(
        sandbox.data.topic(), sandbox.path("zone_trend"), sandbox.drain
    ).output.read()


def stream_zone_trend_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly aggregates per zone for closed windows only."""
    sandbox = Sandbox(spark, data_dir)
    return emit_closed_hours(
        sandbox.data.topic(), sandbox.path("closed_hours"), sandbox.drain
    ).output.read()


def stream_latest_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading per zone, with the zone's registered id."""
    sandbox = Sandbox(spark, data_dir)
    latest = track_latest_readings(
        sandbox.data.topic(),
        sandbox.data.registry(),
        sandbox.path("latest"),
        sandbox.drain,
    )
    return latest.output.read()


def stream_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots, emitting each distinct version once."""
    sandbox = Sandbox(spark, data_dir)
    return emit_new_snapshots(
        sandbox.data.topic(), sandbox.path("versions"), sandbox.drain
    ).output.read()


def stream_sliding_clean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's clean share of consumption over a six-hour sliding window."""
    sandbox = Sandbox(spark, data_dir)
    return track_clean_share(
        sandbox.data.topic(), sandbox.path("clean_share"), sandbox.drain
    ).output.read()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's polls into sessions of continuous polling."""
    sandbox = Sandbox(spark, data_dir)
    return track_poll_sessions(
        sandbox.data.topic(), sandbox.path("sessions"), sandbox.drain
    ).output.read()


def stream_border_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit border flows where the exporter's and importer's reports do not match."""
    sandbox = Sandbox(spark, data_dir)
    return emit_border_disagreements(
        sandbox.data.topic(), sandbox.path("disagreements"), sandbox.drain
    ).output.read()


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for messages whose consumption is an outlier against the zone's stored history."""
    sandbox = Sandbox(spark, data_dir)
    return emit_load_alerts(
        sandbox.data.topic(),
        sandbox.data.readings(),
        sandbox.path("alerts"),
        sandbox.drain,
    ).output.read()
