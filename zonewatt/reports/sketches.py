"""Approximate quantiles and distinct counts, using sketches that can be merged across tasks and days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.times import HOUR, period_start, utc_day, whole_seconds_between
from zonewatt.operators.snapshots import filter_has_snapshot_time

# Limits the relative rank error of a quantile to 1/2000.
QUANTILE_ACCURACY = 2000
# 2^15 registers take 32 KB and give distinct counts a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def compute_load_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate consumption percentiles per zone, plus an overall row with a null zone."""
    agg_exprs = [
        F.count("*").alias("n_readings"),
        *_percentile_columns(F.col("consumption_total"), [5, 50, 95, 99], "mw"),
    ]
    return (
        readings.groupBy("zone")
        .agg(*agg_exprs)
        .unionByName(readings.agg(*agg_exprs), allowMissingColumns=True)
    )


def compute_publish_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the delay from snapshot time to publish time, per publish hour."""
    delay = whole_seconds_between("snapshot_time", "msg_time")
    return (
        filter_has_snapshot_time(messages)
        .groupBy(period_start("msg_time", HOUR).alias("publish_hour"))
        .agg(
            F.count("*").alias("n_messages"),
            F.max(delay).alias("max_seconds"),
            *_percentile_columns(delay, [50, 90, 99], "seconds"),
        )
    )


def build_daily_traffic_sketches(messages: DataFrame) -> DataFrame:
    """Count messages and build HyperLogLog sketches of poll ids and snapshot keys, per publish day."""
    snapshot_key = F.concat(
        F.unix_millis("snapshot_time").cast("string"), F.lit("/"), "zone"
    )
    return messages.groupBy(utc_day("msg_time").alias("publish_day")).agg(
        F.count("*").alias("n_messages"),
        F.hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("polls"),
        F.hll_sketch_agg(snapshot_key, HLL_LG_CONFIG_K).alias("snapshots"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct polls and snapshots per day, plus an overall row with a null day.

    Reads only the output of `build_daily_traffic_sketches`, so any date range can be queried without the topic.
    """
    agg_exprs = [F.zeroifnull(F.sum("n_messages")).alias("n_messages")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("polls", "snapshots")
    ]
    grand_total = sketches.agg(*agg_exprs)
    return (
        sketches.groupBy("publish_day")
        .agg(*agg_exprs)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def _percentile_columns(
    value: Column, percentiles: list[int], unit: str
) -> list[Column]:
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile:02d}_{unit}")
        for index, percentile in enumerate(percentiles)
    ]
