"""Streaming jobs that append each result exactly once, even when input messages are duplicated or late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, TimestampType

from zonewatt.functions.power import as_long
from zonewatt.functions.times import hour_of_day
from zonewatt.operators.flows import (
    BORDER_HOUR_KEY,
    extract_flow_reports,
    is_flow_mismatch,
)
from zonewatt.operators.messages import get_valid_messages
from zonewatt.operators.skew import join_salted
from zonewatt.operators.snapshots import SNAPSHOT_KEY, filter_has_snapshot_time
from zonewatt.schemas import MEASURES, POLL_TIME, RECORD_ID, build_schema
from zonewatt.sources import files
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import Topic
from zonewatt.streaming.run import StreamingJob, StreamRun
from zonewatt.workspace import scratch_space

_FLOW_REPORT_COLUMNS = [*BORDER_HOUR_KEY, "is_sent", "mw"]
_FLOW_REPORT_SCHEMA = build_schema(
    exporter=StringType(),
    importer=StringType(),
    snapshot_time=TimestampType(),
    is_sent=BooleanType(),
    mw=IntegerType(),
    batch_name=StringType(),
)


def emit_new_snapshots(topic: Topic, location: str, run: StreamRun) -> StreamingJob:
    """Emit each snapshot version once, dropping duplicates from repeated polls and replays."""
    versions = filter_has_snapshot_time(
        get_valid_messages(run.subscribe(topic))
    ).select(
        *SNAPSHOT_KEY,
        F.col("updatedAt").alias("updated_at"),
        F.col("isEstimated").alias("is_estimated"),
        *MEASURES,
    )
    return _append_updates(_deduplicate_stream(versions), location, run)


def emit_border_disagreements(
    topic: Topic, location: str, run: StreamRun
) -> StreamingJob:
    """Emit each mismatched pair of sent and received flow reports as soon as both have arrived.

    The state table `<location>_figures` stores each distinct value per border, hour and side, with the batch it first
    arrived in. Each batch reads state only for its own border hours and checks only pairs that include a new report.
    """
    state_table = KeyedTable(
        topic.spark, f"{location}_figures", _FLOW_REPORT_SCHEMA, _FLOW_REPORT_COLUMNS
    )
    state_table.create()
    output = BatchFolder(
        topic.spark,
        location,
        _find_flow_mismatches(state_table.read(), state_table.read()).schema,
    )

    def write_batch(reports: DataFrame, batch_name: str) -> None:
        with scratch_space(topic.spark, "figures") as scratch:
            incoming = scratch.save(reports.distinct())
            time_bounds = incoming.agg(
                *(F.unix_micros(agg_fn("snapshot_time")) for agg_fn in (F.min, F.max))
            ).first()
            in_range = F.col("snapshot_time").between(
                *(F.timestamp_micros(F.lit(bound or 0)) for bound in time_bounds)
            )
            # Exclude state written by this batch, so that a retry still treats its reports as new.
            existing = (
                state_table.read()
                .filter(in_range & (F.col("batch_name") != batch_name))
                .drop("batch_name")
            )
            existing = scratch.save(
                existing.join(incoming, list(BORDER_HOUR_KEY), "left_semi")
            )
            new = scratch.save(
                incoming.join(existing, _FLOW_REPORT_COLUMNS, "left_anti")
            )
            output.write(
                _find_flow_mismatches(new, new.union(existing)).union(
                    _find_flow_mismatches(existing, new)
                ),
                batch_name,
            )
            state_table.upsert(new.withColumn("batch_name", F.lit(batch_name)))

    reports = extract_flow_reports(
        filter_has_snapshot_time(get_valid_messages(run.subscribe(topic)))
    ).select(
        *BORDER_HOUR_KEY,
        F.isnotnull("sent_mw").alias("is_sent"),
        F.coalesce("sent_mw", "received_mw").alias("mw"),
    )
    return StreamingJob(output, run.for_each_batch(reports, write_batch))


def emit_load_alerts(
    topic: Topic,
    readings: DataFrame,
    location: str,
    run: StreamRun,
    tolerance_pct: int = 25,
) -> StreamingJob:
    """Alert when consumption deviates by more than `tolerance_pct` from the zone's mean for that hour of the day.

    The baseline means are computed from the stored `readings` and saved with the checkpoint on the first run, so
    restarts use the same baseline. State holds one row per alert, which suppresses duplicate alerts on replay.
    """
    baseline = _get_or_create_baseline(readings, f"{run.checkpoint}/baseline")
    loads = (
        get_valid_messages(run.subscribe(topic))
        .filter(F.col("consumption_total") > 0)
        .withColumn("hour_of_day", hour_of_day(POLL_TIME))
    )
    scaled_load = (
        F.col("consumption_total").cast("decimal(10)") * F.col("n_stored") * 100
    )
    stored_sum = F.col("stored_sum").cast("decimal(20)")
    is_high = scaled_load > stored_sum * (100 + tolerance_pct)
    is_low = scaled_load < stored_sum * (100 - tolerance_pct)
    alerts = (
        join_salted(
            loads,
            baseline,
            ["zone", "hour_of_day"],
            weight="n_stored",
            spread_by=RECORD_ID,
        )
        .filter(is_high | is_low)
        .select(
            "id",
            "zone",
            POLL_TIME,
            "consumption_total",
            (F.col("stored_sum") / F.col("n_stored")).alias("baseline_mw"),
            F.when(is_high, "high").otherwise("low").alias("direction"),
        )
    )
    return _append_updates(_deduplicate_stream(alerts), location, run)


def _find_flow_mismatches(
    sender_reports: DataFrame, receiver_reports: DataFrame
) -> DataFrame:
    sent = sender_reports.filter("is_sent").select(
        *BORDER_HOUR_KEY, F.col("mw").alias("sent_mw")
    )
    received = receiver_reports.filter("NOT is_sent").select(
        *BORDER_HOUR_KEY, F.col("mw").alias("received_mw")
    )
    pairs = sent.join(received, list(BORDER_HOUR_KEY)).filter(
        is_flow_mismatch(F.col("sent_mw"), F.col("received_mw"))
    )
    return pairs.withColumn("gap_mw", as_long("sent_mw") - F.col("received_mw"))


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of `stream` only in the batch where it first appears. Requires `update` output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task; an aggregation combines them map-side first.
    In a streaming query, `now()` is the batch timestamp, which is stable across retries.
    """
    distinct_rows = stream.groupBy(*stream.columns).agg(
        (F.min(F.now()) == F.max(F.now())).alias("in_one_batch")
    )
    return distinct_rows.filter("in_one_batch").drop("in_one_batch")


def _get_or_create_baseline(readings: DataFrame, path: str) -> DataFrame:
    baseline = (
        readings.filter(F.col("consumption_total") > 0)
        .groupBy("zone", hour_of_day(POLL_TIME).alias("hour_of_day"))
        .agg(
            F.sum("consumption_total").alias("stored_sum"),
            F.count("*").alias("n_stored"),
        )
    )
    if not files.is_write_complete(readings.sparkSession, path):
        files.write_parquet_folder(baseline, path)
    return readings.sparkSession.read.schema(baseline.schema).parquet(path)


def _append_updates(stream: DataFrame, location: str, run: StreamRun) -> StreamingJob:
    output = BatchFolder(stream.sparkSession, location, stream.schema)
    return StreamingJob(output, run.for_each_batch(stream, output.write, "update"))
