"""Dashboard reports on each zone's current state and trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import trend_aggregates, as_long
from zonewatt.functions.text import is_filled
from zonewatt.functions.times import (
    DAY,
    HOUR,
    period_start,
    utc_day,
    whole_seconds_between,
)
from zonewatt.operators.polls import registry_zone
from zonewatt.operators.skew import last_row_per_key
from zonewatt.schemas import POLL_TIME, READING_ORDER


def latest_per_zone(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each zone, breaking ties by highest id."""
    return last_row_per_key(readings, ["zone"], READING_ORDER)


def zone_trend(readings: DataFrame) -> DataFrame:
    """Aggregate consumption and production per zone at hourly and daily grain, with one scan and one shuffle."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(POLL_TIME, seconds).alias("period_start"),
        )
        for grain, seconds in {"hour": HOUR, "day": DAY}.items()
    ]
    by_period = readings.select("*", F.inline(F.array(*periods)))
    return by_period.groupBy("zone", "grain", "period_start").agg(*trend_aggregates())


def net_import(readings: DataFrame) -> DataFrame:
    """Compute each zone's daily mean net imports (imports minus exports) and their share of its consumption."""
    net_import_mw = as_long("import_total") - F.col("export_total")
    return readings.groupBy("zone", utc_day(POLL_TIME).alias("poll_day")).agg(
        F.count("*").alias("n_readings"),
        F.avg(net_import_mw).alias("avg_net_import_mw"),
        F.try_divide(F.sum(net_import_mw), F.sum("consumption_total")).alias(
            "import_dependence"
        ),
    )


def downsample_for_charts(readings: DataFrame, seconds: int = 6 * HOUR) -> DataFrame:
    """Downsample to the first, last, min and max reading per zone and period (M4), preserving the plotted line."""
    point_columns = [*READING_ORDER, "consumption_total"]
    aggregates = {
        "first": F.min(F.struct(F.lit(0).cast("long").alias("rank"), *point_columns)),
        "last": F.max(F.struct(F.lit(0).cast("long").alias("rank"), *point_columns)),
        "low": F.min(
            F.struct(as_long("consumption_total").alias("rank"), *point_columns)
        ),
        "high": F.min(
            F.struct((-as_long("consumption_total")).alias("rank"), *point_columns)
        ),
    }
    return (
        readings.groupBy("zone", period_start(POLL_TIME, seconds).alias("period_start"))
        .agg(*(aggregate.alias(kind) for kind, aggregate in aggregates.items()))
        .unpivot(["zone", "period_start"], list(aggregates), "point_kind", "point")
        .select(
            "zone",
            "period_start",
            "point_kind",
            "point.id",
            f"point.{POLL_TIME}",
            "point.consumption_total",
        )
    )


def zone_freshness(
    readings: DataFrame, registry: DataFrame, stale_after: int = HOUR
) -> DataFrame:
    """Classify each stored or registered zone as `fresh`, `stale` or `never_seen`.

    Age is relative to the latest poll across all zones rather than wall-clock time, so the report is deterministic.
    """
    zone_rows = readings.select("zone", POLL_TIME).unionByName(
        registry.filter(is_filled(registry_zone())).select(
            registry_zone().alias("zone")
        ),
        allowMissingColumns=True,
    )
    status = (
        F.when(F.col("n_readings") == 0, "never_seen")
        .when(F.col("age_seconds") > stale_after, "stale")
        .otherwise("fresh")
    )
    return (
        zone_rows.groupBy("zone")
        .agg(
            F.bool_or(F.isnull(POLL_TIME)).alias("registered"),
            F.count(POLL_TIME).alias("n_readings"),
            F.max(POLL_TIME).alias("last_poll"),
        )
        .withColumn(
            "age_seconds",
            whole_seconds_between("last_poll", readings.agg(F.max(POLL_TIME)).scalar()),
        )
        .withColumn("status", status)
    )
