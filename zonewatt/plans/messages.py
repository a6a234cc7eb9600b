"""Queries that parse, validate, deduplicate and audit the topic's messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.jobs.topic import split_by_validity
from zonewatt.operators import snapshots
from zonewatt.operators.messages import VALID, flatten, parse_messages
from zonewatt.plans.dataset import Dataset, Sandbox
from zonewatt.reports import delivery, quality, sketches
from zonewatt.schemas import MESSAGE_SCHEMA, READING_COLUMNS, RECORD_ID
from zonewatt.sources.tables import save_table


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's 19 fields strictly by their declared types, so a quoted zone id becomes null."""
    messages = parse_messages(Dataset(spark, data_dir).records(), strict_zoneid=True)
    return messages.select(*RECORD_ID, *MESSAGE_SCHEMA.names)


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantined outputs, then read back each record's validation result."""
    sandbox = Sandbox(spark, data_dir)
    valid, quarantine = split_by_validity(sandbox.data.topic(), sandbox.path("checked"))
    columns = (*RECORD_ID, "verdict", "id", "zone", "value_bytes")
    accepted = valid.withColumn("verdict", F.lit(VALID)).select(*columns)
    return accepted.union(
        quarantine.withColumnRenamed("reason", "verdict").select(*columns)
    )


def flatten_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record, keeping unreported values as null instead of 0."""
    return flatten(parse_messages(Dataset(spark, data_dir).records())).select(
        *RECORD_ID, *READING_COLUMNS
    )


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages to one reading per zone and snapshot hour."""
    return snapshots.dedupe_snapshots(Dataset(spark, data_dir).messages())


def snapshot_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every version of each snapshot as a table, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    return save_table(
        quality.revision_history(sandbox.data.messages()),
        sandbox.path("revision_history"),
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, replays and late messages per partition."""
    return delivery.audit_delivery(Dataset(spark, data_dir).records())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in the raw messages."""
    return delivery.schema_drift(Dataset(spark, data_dir).records())


def fuel_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each zone's fuel values are missing, as distinct from zero."""
    return quality.compute_fuel_completeness(Dataset(spark, data_dir).snapshots())


def reported_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API's reported clean energy shares with its own fuel breakdown."""
    return quality.check_reported_shares(Dataset(spark, data_dir).snapshots())


def estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of estimates against the measurements that replaced them."""
    return quality.estimate_error(Dataset(spark, data_dir).messages())


def approx_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of the delay from snapshot time to publish time."""
    return sketches.compute_publish_delay_quantiles(Dataset(spark, data_dir).messages())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one sketch per day, and estimate distinct poll and snapshot counts from the saved sketches."""
    sandbox = Sandbox(spark, data_dir)
    daily_sketches = save_table(
        sketches.build_daily_traffic_sketches(sandbox.data.messages()),
        sandbox.path("traffic_sketches"),
    )
    return sketches.estimate_distinct_counts(daily_sketches)
