"""Reports on each zone's fuel mix, clean energy share and emissions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.power import (
    sum_columns,
    fuel_sum,
    percentage,
    positive_fuel_sum,
    unpivot_fuels,
)
from zonewatt.functions.times import HOUR, period_number, utc_day
from zonewatt.operators.readings import get_hourly_readings
from zonewatt.operators.skew import top_n_per_key
from zonewatt.schemas import (
    CONSUMPTION,
    FOSSIL,
    FOSSIL_FREE,
    FUELS,
    POLL_TIME,
    PRODUCTION,
    RENEWABLE,
    SIDES,
    WIND_AND_SOLAR,
)
from zonewatt.workspace import materialize

FUEL_CATEGORIES = {
    "renewable": RENEWABLE,
    "nuclear": ("nuclear",),
    "fossil": FOSSIL,
    "unknown": ("unknown",),
}
# Default life-cycle emission factors, in kg of CO2 equivalent per MWh.
EMISSION_FACTORS = {
    "nuclear": 12,
    "geothermal": 38,
    "biomass": 230,
    "coal": 820,
    "solar": 45,
    "wind": 11,
    "hydro": 24,
    "gas": 490,
    "oil": 650,
    "unknown": 700,
}


def fuel_mix(readings: DataFrame) -> DataFrame:
    """Compute the mean MW per zone, side and fuel, and each fuel's share of that side's ten-fuel total."""
    zone_totals = readings.groupBy("zone").agg(
        F.count("*").alias("n_readings"),
        *(F.sum(fuel_sum(side)).alias(side.name) for side in SIDES),
        *(F.sum(column).alias(column) for side in SIDES for column in side.columns()),
    )
    by_fuel = unpivot_fuels(
        lambda side, fuel: f"{side.column(fuel)} / n_readings AS avg_mw, "
        f"try_divide({side.column(fuel)}, {side.name}) AS share"
    )
    return zone_totals.select("zone", by_fuel)


def compute_carbon_footprint(
    readings: DataFrame, factors: Mapping[str, float] = EMISSION_FACTORS
) -> DataFrame:
    """Compute each zone's daily emissions (kg) and carbon intensity (kg per MWh) for consumption and production.

    `factors` maps each fuel to its kg per MWh. Each hourly reading represents one hour; negative values count as 0.
    """
    if factors.keys() != set(FUELS):
        raise ValueError(
            f"One emission factor is needed for each of {', '.join(FUELS)}"
        )
    emissions = {
        side: F.sum(
            sum_columns(
                positive_fuel_sum(side, [fuel]) * float(factors[fuel]) for fuel in FUELS
            )
        )
        for side in SIDES
    }
    energy = {side: F.sum(positive_fuel_sum(side)) for side in SIDES}
    by_day = get_hourly_readings(readings).groupBy(
        "zone", utc_day(POLL_TIME).alias("poll_day")
    )
    return by_day.agg(
        F.count("*").alias("n_hours"),
        *(emissions[side].alias(f"{side.name}_kg") for side in SIDES),
        *(
            F.try_divide(emissions[side], energy[side]).alias(f"{side.name}_intensity")
            for side in SIDES
        ),
    )


def clean_share(readings: DataFrame) -> DataFrame:
    """Compute the renewable and fossil-free percentages of each reading's consumption across the ten fuels."""
    return readings.select(
        "id",
        "zone",
        POLL_TIME,
        percentage(fuel_sum(CONSUMPTION, RENEWABLE), fuel_sum(CONSUMPTION)).alias(
            "renewable_pct"
        ),
        percentage(fuel_sum(CONSUMPTION, FOSSIL_FREE), fuel_sum(CONSUMPTION)).alias(
            "fossil_free_pct"
        ),
    )


def build_production_cube(readings: DataFrame) -> DataFrame:
    """Build a cube of MWh produced by zone, day and fuel category; rolled-up dimensions are null in subtotal rows.

    Each hourly reading represents one hour. Categories are unpivoted only after the cube, so the hours
    in each row can be counted without a distinct count.
    """
    categories = {**FUEL_CATEGORIES, "all_kinds": FUELS}
    return (
        get_hourly_readings(readings)
        .withColumn("poll_day", utc_day("hour_start"))
        .cube("zone", "poll_day")
        .agg(
            F.count("*").alias("n_zone_hours"),
            *(
                F.sum(fuel_sum(PRODUCTION, fuels)).alias(category)
                for category, fuels in categories.items()
            ),
        )
        .unpivot(
            ["zone", "poll_day", "n_zone_hours"],
            list(categories),
            "source_kind",
            "energy_mwh",
        )
        .replace("all_kinds", None, "source_kind")
        .select("zone", "poll_day", "source_kind", "energy_mwh", "n_zone_hours")
    )


def rank_zones_by_renewables(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top zones by renewable share of consumption, with their overall rank on the previous day.

    Ranking a full day would sort all zones in a single task. Instead, a top zone's previous rank is one plus
    the number of zones ahead of it, counted without shuffling their rows. Each broadcast holds at most
    `places` rows per calendar day.
    """
    renewable = F.sum(fuel_sum(CONSUMPTION, RENEWABLE))
    consumed = F.sum(fuel_sum(CONSUMPTION))
    shares = materialize(
        readings.groupBy(utc_day(POLL_TIME).alias("poll_day"), "zone")
        .agg(
            F.when(consumed > 0, percentage(renewable, consumed)).alias("renewable_pct")
        )
        .filter(F.isnotnull("renewable_pct")),
        "daily_shares",
    )
    top_zones = top_n_per_key(
        shares, ["poll_day"], [F.desc("renewable_pct"), "zone"], places
    )
    previous_day_keys = F.broadcast(
        top_zones.select(F.date_sub("poll_day", 1).alias("poll_day"), "zone")
    )
    sort_key = F.struct((-F.col("renewable_pct")).alias("behind"), "zone")
    previous_sort_keys = shares.join(previous_day_keys, ["poll_day", "zone"]).select(
        "poll_day", sort_key.alias("leader")
    )
    previous_ranks = (
        shares.join(F.broadcast(previous_sort_keys), "poll_day")
        .filter(sort_key <= F.col("leader"))
        .groupBy(
            F.date_add("poll_day", 1).alias("poll_day"),
            F.col("leader.zone").alias("zone"),
        )
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_zones.join(
        F.broadcast(previous_ranks), ["poll_day", "zone"], "left"
    ).select("poll_day", "place", "zone", "renewable_pct", "previous_place")


def find_low_wind_solar_periods(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with wind and solar output below half the zone's mean."""
    zone_window = Window.partitionBy("zone")
    is_low = F.col("output") * 2 * F.count("*").over(zone_window) < F.sum(
        "output"
    ).over(zone_window)
    run_id = period_number("hour_start", HOUR) - F.row_number().over(
        zone_window.orderBy("hour_start")
    )
    production_metrics = readings.withColumns(
        {
            "produces": fuel_sum(PRODUCTION) > 0,
            "output": fuel_sum(PRODUCTION, WIND_AND_SOLAR),
            "fossil": fuel_sum(PRODUCTION, FOSSIL),
        }
    )
    return (
        get_hourly_readings(production_metrics)
        .filter("produces")
        .withColumn("is_low", is_low)
        .filter("is_low")
        .withColumn("spell", run_id)
        .groupBy("zone", "spell")
        .agg(
            F.min("hour_start").alias("spell_start"),
            F.count("*").alias("n_hours"),
            F.avg("output").alias("avg_output_mw"),
            F.avg("fossil").alias("avg_fossil_mw"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("spell")
    )
