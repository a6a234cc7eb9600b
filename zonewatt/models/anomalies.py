"""Detect hourly loads that are outliers for their zone and time."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.times import hour_of_day, is_weekend
from zonewatt.operators.readings import get_hourly_load, repartition_by_zone

# Peer groups as (grouping columns, minimum number of other readings), from most to least specific.
_PEER_GROUPS = (
    (("zone", "hour_of_day", "is_weekend"), 3),
    (("zone", "hour_of_day"), 3),
    (("zone",), 1),
)


def score_anomalies(readings: DataFrame, factor: float = 2.0) -> DataFrame:
    """Score each hourly load by its absolute log ratio to `expected_mw`, and flag those off by more than `factor`.

    The expected load is the leave-one-out median of the most specific peer group with enough readings, so an outlier
    neither affects its own baseline nor skews those of its peers. A zone with a single reading falls back to the
    geometric mean of the zones that have more than one.
    """
    hourly_df = get_hourly_load(readings).select(
        "zone", "hour_start", F.col("consumption_total").alias("actual_mw")
    )
    load_df = repartition_by_zone(hourly_df)
    zone_log_means = hourly_df.groupBy("zone").agg(
        F.when(F.count("*") > 1, F.avg(F.log("actual_mw"))).alias("level")
    )
    fallback_mw = zone_log_means.agg(
        F.round(F.exp(F.zeroifnull(F.avg("level"))))
    ).scalar()

    baseline_df = load_df.withColumns(
        {
            "hour_of_day": hour_of_day("hour_start"),
            "is_weekend": is_weekend("hour_start"),
            "expected_mw": F.lit(None).cast("double"),
        }
    )
    for group_cols, min_peers in _PEER_GROUPS:
        baseline_df = _impute_peer_median(baseline_df, group_cols, min_peers)
    score = F.abs(F.log(F.col("actual_mw") / F.col("expected_mw")))
    return baseline_df.withColumn(
        "expected_mw", F.coalesce("expected_mw", fallback_mw)
    ).select(
        *load_df.columns,
        "expected_mw",
        score.alias("score"),
        (score > math.log(factor)).alias("is_anomaly")
    )


def _impute_peer_median(
    load_df: DataFrame, group_cols: Sequence[str], min_peers: int
) -> DataFrame:
    """Fill null `expected_mw` with the group's leave-one-out median if the row has at least `min_peers` peers."""
    window = Window.partitionBy(*group_cols)

    def get_nth_value(position: Column) -> Column:
        return F.max(
            F.when(F.col("rank") == position, F.col("actual_mw").cast("double"))
        ).over(window)

    def get_nth_peer_value(position: Column) -> Column:
        return F.when(position < F.col("rank"), get_nth_value(position)).otherwise(
            get_nth_value(position + 1)
        )

    median = (
        get_nth_peer_value(F.expr("(n_others + 1) div 2"))
        + get_nth_peer_value(F.expr("n_others div 2 + 1"))
    ) / 2
    return (
        load_df.withColumn("rank", F.row_number().over(window.orderBy("actual_mw")))
        .withColumn("n_others", F.count("*").over(window) - 1)
        .withColumn(
            "expected_mw",
            F.coalesce("expected_mw", F.when(F.col("n_others") >= min_peers, median)),
        )
    )
