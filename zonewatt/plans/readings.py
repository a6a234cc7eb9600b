"""Reports on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.plans.dataset import Dataset
from zonewatt.reports import dashboard, fuels, load, polling, quality, sketches


def latest_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each zone."""
    return dashboard.latest_per_zone(Dataset(spark, data_dir).readings())


def zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily consumption and production per zone."""
    return dashboard.zone_trend(Dataset(spark, data_dir).readings())


def net_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily net import and import dependence."""
    return dashboard.net_import(Dataset(spark, data_dir).readings())


def dashboard_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings to four points per zone and six-hour bucket for long-range charts."""
    return dashboard.downsample_for_charts(Dataset(spark, data_dir).readings())


def zone_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zone as fresh, stale, never seen or unregistered."""
    dataset = Dataset(spark, data_dir)
    return dashboard.zone_freshness(dataset.readings(), dataset.registry())


def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean MW and share per fuel."""
    return fuels.fuel_mix(Dataset(spark, data_dir).readings())


def clean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable and fossil-free percentages of each reading."""
    return fuels.clean_share(Dataset(spark, data_dir).readings())


def carbon_footprint_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily emissions and carbon intensity using the default emission factors."""
    return fuels.compute_carbon_footprint(
        Dataset(spark, data_dir).readings(), fuels.EMISSION_FACTORS
    )


def production_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy production by zone, day and source category, with subtotals."""
    return fuels.build_production_cube(Dataset(spark, data_dir).readings())


def clean_ranking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten zones by renewable share."""
    return fuels.rank_zones_by_renewables(Dataset(spark, data_dir).readings())


def low_wind_solar_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours with low wind and solar output."""
    return fuels.find_low_wind_solar_periods(Dataset(spark, data_dir).readings())


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each zone's readings to a regular hourly series, filling short gaps."""
    return load.resample_hourly(Dataset(spark, data_dir).readings())


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted MWh per zone and day."""
    return load.compute_daily_energy(Dataset(spark, data_dir).readings())


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily peak load, base load and load factor."""
    return load.compute_daily_peak_load(Dataset(spark, data_dir).readings())


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's typical consumption by hour of day."""
    return load.compute_load_profile(Dataset(spark, data_dir).readings())


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load that each zone meets or exceeds for a given share of its hours."""
    return load.compute_load_duration_curve(Dataset(spark, data_dir).readings())


def rolling_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and peak consumption at each reading."""
    return load.compute_rolling_consumption(Dataset(spark, data_dir).readings())


def residual_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's five steepest upward and downward ramps in residual load."""
    return load.rank_residual_load_ramps(Dataset(spark, data_dir).readings())


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily consumption with the same day of the previous week."""
    return load.compare_week_over_week(Dataset(spark, data_dir).readings())


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours without a reading."""
    return polling.find_poll_gaps(Dataset(spark, data_dir).readings())


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two hours in which a zone's values did not change."""
    return polling.find_stale_feed_periods(Dataset(spark, data_dir).readings())


def power_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose power totals do not balance."""
    return quality.find_unbalanced_readings(Dataset(spark, data_dir).readings())


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate consumption percentiles, per zone and overall."""
    return sketches.compute_load_quantiles(Dataset(spark, data_dir).readings())
