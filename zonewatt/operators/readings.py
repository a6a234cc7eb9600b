"""Base views of the stored readings, used by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.text import is_filled
from zonewatt.functions.times import HOUR, period_start
from zonewatt.operators.skew import last_row_per_key
from zonewatt.schemas import MEASURES, POLL_TIME, READING_ORDER
from zonewatt.session import get_shuffle_partitions


def is_usable() -> Column:
    """Check whether a stored reading has both a zone and a poll time."""
    return is_filled("zone") & F.isnotnull(POLL_TIME)


def filter_usable_readings(stored: DataFrame) -> DataFrame:
    """Keep the stored readings that have a zone and a poll time, and fill null measures with 0."""
    return stored.filter(is_usable()).fillna(0, list(MEASURES))


def get_hourly_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate usable readings to the latest per zone and clock hour, adding `hour_start`.

    This caps each zone at 8,784 rows per year regardless of polling frequency, so windows partitioned by
    zone are safe to use on the result.
    """
    with_hour = readings.withColumn("hour_start", period_start(POLL_TIME, HOUR))
    return last_row_per_key(with_hour, ["zone", "hour_start"], READING_ORDER)


def get_hourly_load(readings: DataFrame) -> DataFrame:
    """Return the hourly readings with positive consumption. A stored 0 means the value was not reported."""
    return get_hourly_readings(readings).filter(F.col("consumption_total") > 0)


def repartition_by_zone(hourly_readings: DataFrame) -> DataFrame:
    """Repartition hourly readings by zone so that downstream windows and aggregations share one shuffle.

    Medians are expensive relative to their input size, so the partition count is explicit to prevent AQE coalescing.
    """
    return hourly_readings.repartition(
        get_shuffle_partitions(hourly_readings.sparkSession), "zone"
    )
