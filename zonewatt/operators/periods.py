"""Time filters relative to the latest data rather than wall-clock time, so that runs are reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.times import DAY, period_number


def in_last_days(df: DataFrame, time_column: str, days: int) -> Column:
    """Return a predicate for the last `days` UTC calendar days, ending on the latest date in `df`."""
    last_day = df.agg(F.max(period_number(time_column, DAY))).first()[0] or 0
    return F.col(time_column) >= F.timestamp_seconds(F.lit((last_day + 1 - days) * DAY))
