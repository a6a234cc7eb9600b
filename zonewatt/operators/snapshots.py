"""Deduplicate polled messages into snapshots, one per zone and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.operators.skew import last_row_per_key
from zonewatt.schemas import MEASURES, POLL_ORDER, READING_COLUMNS

SNAPSHOT_KEY = ("zone", "snapshot_time")


def filter_has_snapshot_time(messages: DataFrame) -> DataFrame:
    """Filter valid messages to those with a non-null `snapshot_time`."""
    return messages.filter(F.col("snapshot_time").isNotNull())


def get_latest_snapshots(messages: DataFrame) -> DataFrame:
    """Return the most recently polled valid message for each zone and snapshot time."""
    return last_row_per_key(
        filter_has_snapshot_time(messages), SNAPSHOT_KEY, POLL_ORDER
    )


def dedupe_snapshots(messages: DataFrame) -> DataFrame:
    """Return the most recently polled reading of each snapshot, with its distinct poll count in `n_polls`.

    Deduplicates replayed messages per poll, then polls per snapshot. Both steps use map-side aggregation.
    """
    message = F.struct(
        *POLL_ORDER, "zoneid", *MEASURES, F.col("isEstimated").alias("is_estimated")
    )
    return (
        filter_has_snapshot_time(messages)
        .groupBy(*SNAPSHOT_KEY, "id")
        .agg(F.max(message).alias("last"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("last").alias("last"), F.count("*").alias("n_polls"))
        .select(*SNAPSHOT_KEY, "last.*", "n_polls")
        .select("snapshot_time", *READING_COLUMNS, "is_estimated", "n_polls")
    )
