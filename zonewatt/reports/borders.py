"""Reports on neighbouring zones: cross-border flows, flow reconciliation and wind correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.times import utc_day
from zonewatt.operators.flows import (
    BORDER_HOUR_KEY,
    explode_border_flows,
    extract_flow_reports,
    is_flow_mismatch,
)
from zonewatt.operators.snapshots import SNAPSHOT_KEY
from zonewatt.schemas import EXPORT_MAP, IMPORT_MAP, PRODUCTION
from zonewatt.workspace import materialize


def border_flows(messages: DataFrame) -> DataFrame:
    """Compute the mean and peak imports and exports per zone and neighbour.

    Every valid message is counted, so values that were polled more often carry more weight.
    """
    return (
        explode_border_flows(messages)
        .groupBy("zone", "neighbour", "direction")
        .agg(
            F.count("*").alias("n_reports"),
            F.avg("mw").alias("avg_mw"),
            F.max("mw").alias("max_mw"),
        )
    )


def check_border_mirror(snapshots: DataFrame) -> DataFrame:
    """Reconcile the exporter's reported flows with the importer's, per border and day.

    Both reports of a flow share a key, so a single aggregation pairs them without a self-join.
    """
    sent = F.col("sent_mw")
    received = F.col("received_mw")
    both_reported = sent.isNotNull() & received.isNotNull()
    return (
        extract_flow_reports(snapshots)
        .groupBy(*BORDER_HOUR_KEY)
        .agg(F.max(sent).alias("sent_mw"), F.max(received).alias("received_mw"))
        .groupBy("exporter", "importer", utc_day("snapshot_time").alias("flow_day"))
        .agg(
            F.count_if(both_reported).alias("n_both"),
            F.count_if(received.isNull()).alias("n_sent_only"),
            F.count_if(sent.isNull()).alias("n_received_only"),
            F.sum(F.when(both_reported, sent)).alias("sent_sum"),
            F.sum(F.when(both_reported, received)).alias("received_sum"),
            F.count_if(is_flow_mismatch(sent, received)).alias("n_mismatch"),
        )
    )


def wind_correlation(snapshots: DataFrame, min_samples: int = 12) -> DataFrame:
    """Compute the Pearson correlation of wind output for neighbours with at least `min_samples` paired observations.

    To avoid skew, each pair is first joined to hourly data on a zone that itself lists the other as a neighbour.
    A hub listed by many zones is then only looked up by zone and hour, so its rows never fan out in a single task.
    """
    wind = F.col(PRODUCTION.field)["wind"].alias("wind")
    reports = materialize(
        snapshots.select(*SNAPSHOT_KEY, wind, IMPORT_MAP, EXPORT_MAP), "wind_reports"
    )
    zone_pairs = (
        explode_border_flows(reports)
        .filter(F.col("zone") != F.col("neighbour"))
        .groupBy(
            F.least("zone", "neighbour").alias("zone_a"),
            F.greatest("zone", "neighbour").alias("zone_b"),
        )
        .agg(F.bool_or(F.col("zone") < F.col("neighbour")).alias("named_by_a"))
        .selectExpr(
            "*",
            "if(named_by_a, zone_a, zone_b) AS zone",
            "if(named_by_a, zone_b, zone_a) AS neighbour",
        )
    )
    hourly_wind = reports.filter(F.isnotnull("wind")).select(*SNAPSHOT_KEY, "wind")
    stddev_product = F.sqrt(F.var_pop("wind") * F.var_pop("neighbour_wind"))
    both_vary = (F.min("wind") < F.max("wind")) & (
        F.min("neighbour_wind") < F.max("neighbour_wind")
    )
    return (
        zone_pairs.join(hourly_wind, "zone")
        .join(
            hourly_wind.toDF("neighbour", "snapshot_time", "neighbour_wind"),
            ["neighbour", "snapshot_time"],
        )
        .groupBy("zone_a", "zone_b")
        .agg(
            F.count("*").alias("n_times"),
            F.when(
                both_vary,
                F.try_divide(F.covar_pop("wind", "neighbour_wind"), stddev_product),
            ).alias("correlation"),
        )
        .filter(F.col("n_times") >= min_samples)
    )
