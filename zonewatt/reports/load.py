"""How much each zone consumes, and when.

Windows over a whole zone run only on its hourly or daily rows, whose number the calendar bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.power import fuel_sum, percentage
from zonewatt.functions.times import (
    DAY,
    HOUR,
    WEEK,
    hour_of_day,
    is_weekend,
    period_number,
    seconds_between,
    utc_day,
)
from zonewatt.operators.readings import (
    get_hourly_load,
    get_hourly_readings,
    repartition_by_zone,
)
from zonewatt.operators.series import (
    compute_daily_integrals,
    compute_rolling_aggregates,
)
from zonewatt.operators.skew import last_row_per_key, top_n_per_key
from zonewatt.schemas import POLL_TIME, PRODUCTION, TOTALS, WIND_AND_SOLAR


def resample_hourly(readings: DataFrame, carry_hours: int = 6) -> DataFrame:
    """Every hour from a zone's first reading to its last: `observed`, `carried` forward, or `missing`.

    The last known totals are carried for `carry_hours` at most, so a short outage is bridged and a long one shows.
    """
    hour = period_number("hour_start", HOUR)
    hours_to_next = (
        F.lead(hour).over(Window.partitionBy("zone").orderBy("hour_start")) - hour
    )
    known = F.col("age") <= carry_hours
    return (
        get_hourly_readings(readings)
        .withColumn("last_age", F.zeroifnull(hours_to_next - 1))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            "zone",
            F.timestamp_seconds((hour + F.col("age")) * HOUR).alias("hour_start"),
            F.when(F.col("age") == 0, "observed")
            .when(known, "carried")
            .otherwise("missing")
            .alias("status"),
            F.when(known, F.col("id")).alias("source_id"),
            *(F.when(known, F.col(total)).alias(total) for total in TOTALS),
        )
    )


def compute_daily_energy(readings: DataFrame, max_hold: int = 2 * HOUR) -> DataFrame:
    """MWh per zone and day, with each reading holding until the next one but `max_hold` seconds at most.

    Polling faster therefore adds no energy. Of readings at the same time, the one with the greatest id counts.
    """
    rates = {"covered_hours": F.lit(1)} | {
        total.replace("_total", "_mwh"): F.col(total) for total in TOTALS
    }
    samples = last_row_per_key(readings, ["zone", POLL_TIME], ["id"]).withColumns(rates)
    return compute_daily_integrals(
        samples, "zone", POLL_TIME, list(rates), max_hold
    ).withColumnRenamed("day", "energy_day")


def compute_daily_peak_load(readings: DataFrame) -> DataFrame:
    """Each zone's daily peak and base load, the hour of the peak, and the mean as a part of the peak."""
    load = F.col("consumption_total")
    # One number that ranks by load and then by earliest hour keeps this a hash aggregation.
    peak_rank = load.cast("long") * 24 - hour_of_day("hour_start")
    return (
        get_hourly_load(readings)
        .groupBy("zone", utc_day("hour_start").alias("poll_day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.max(load).alias("peak_mw"),
            F.max_by("hour_start", peak_rank).alias("peak_hour"),
            F.min(load).alias("base_mw"),
            (F.avg(load) / F.max(load)).alias("load_factor"),
        )
    )


def compute_load_profile(readings: DataFrame) -> DataFrame:
    """Each zone's typical consumption by hour of the day, on weekdays and at weekends.

    `relative_load` is the hour's mean over the zone's overall mean, which makes zones of any size comparable.
    """
    zone = Window.partitionBy("zone")
    zone_mean = F.sum("sum_mw").over(zone) / F.sum("n_hours").over(zone)
    return (
        repartition_by_zone(get_hourly_load(readings))
        .groupBy(
            "zone",
            is_weekend("hour_start").alias("is_weekend"),
            hour_of_day("hour_start").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("consumption_total").alias("sum_mw"),
            F.avg("consumption_total").alias("avg_mw"),
            F.median("consumption_total").alias("median_mw"),
        )
        .withColumn("relative_load", F.col("avg_mw") / zone_mean)
        .drop("sum_mw")
    )


def compute_load_duration_curve(readings: DataFrame, step_pct: int = 5) -> DataFrame:
    """The consumption that each zone reaches or exceeds during 0, 5, ... 100 percent of its hours.

    Every point is a load that really occurred: 0 percent gives the peak and 100 the least.
    """
    position = F.expr("int(greatest(1, (pct_of_hours * n_hours + 99) div 100))")
    return (
        get_hourly_load(readings)
        .repartition("zone")
        .groupBy("zone")
        .agg(
            F.count("*").alias("n_hours"),
            F.sort_array(F.collect_list("consumption_total"), False).alias("loads"),
        )
        .withColumn("pct_of_hours", F.explode(F.lit(list(range(0, 101, step_pct)))))
        .select(
            "zone",
            "pct_of_hours",
            "n_hours",
            F.element_at("loads", position).alias("load_mw"),
        )
    )


def compute_rolling_consumption(readings: DataFrame) -> DataFrame:
    """The mean and peak of a zone's consumption over the 24 hours up to each of its readings.

    The window leaves out a reading exactly 24 hours old, and includes all readings of the same instant.
    """
    windows = compute_rolling_aggregates(
        readings, "zone", POLL_TIME, "consumption_total", DAY
    )
    return readings.join(windows, ["zone", POLL_TIME], "left").select(
        "id",
        "zone",
        POLL_TIME,
        F.col("count").alias("n_readings"),
        (F.col("sum") / F.col("count")).alias("avg_24h_mw"),
        F.col("max").alias("max_24h_mw"),
    )


def rank_residual_load_ramps(readings: DataFrame, places: int = 5) -> DataFrame:
    """Each zone's steepest hour-to-hour rises and falls in the demand that wind and solar leave uncovered.

    These are the changes that the other plants and the imports have to follow. There is no ramp across a missing
    hour.
    """
    in_order = Window.partitionBy("zone").orderBy("hour_start")
    follows_on = (
        seconds_between(F.lag("hour_start").over(in_order), "hour_start") == HOUR
    )
    ramps = (
        get_hourly_load(readings)
        .withColumn(
            "residual_mw",
            F.col("consumption_total") - fuel_sum(PRODUCTION, WIND_AND_SOLAR),
        )
        .withColumn(
            "ramp_mw",
            F.when(
                follows_on, F.col("residual_mw") - F.lag("residual_mw").over(in_order)
            ),
        )
        .filter(F.col("ramp_mw") != 0)
        .withColumn("direction", F.when(F.col("ramp_mw") > 0, "up").otherwise("down"))
    )
    steepest = top_n_per_key(
        ramps, ["zone", "direction"], [F.abs("ramp_mw").desc(), "hour_start"], places
    )
    return steepest.select(
        "zone", "direction", "place", "hour_start", "residual_mw", "ramp_mw"
    )


def compare_week_over_week(readings: DataFrame) -> DataFrame:
    """Each zone's daily consumption against the same hours a week before; only paired hours count."""
    week_before = (
        Window.partitionBy("zone")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-WEEK, -WEEK)
    )
    now = F.sum("consumption_total")
    before = F.sum("before")
    return (
        get_hourly_load(readings)
        .withColumn("before", F.max("consumption_total").over(week_before))
        .filter(F.isnotnull("before"))
        .groupBy("zone", utc_day("hour_start").alias("poll_day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("consumption_total").alias("avg_mw"),
            F.avg("before").alias("avg_mw_week_before"),
            percentage(now - before, before).alias("change_pct"),
        )
    )
