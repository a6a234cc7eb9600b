"""Queries that train each model on a data directory and return its results."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.models.anomalies import score_anomalies
from zonewatt.models.clusters import cluster_zones
from zonewatt.models.estimates import backtest_estimate_classifier
from zonewatt.models.forecast import backtest_load_forecast
from zonewatt.models.fossil_response import fit_fossil_response
from zonewatt.plans.dataset import Dataset


def load_forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts and the actual load for the last two days."""
    return backtest_load_forecast(Dataset(spark, data_dir).readings()).forecasts


def zone_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into six clusters by production fuel mix."""
    return cluster_zones(Dataset(spark, data_dir).readings())


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hourly load by its deviation from the baseline for its zone and time."""
    return score_anomalies(Dataset(spark, data_dir).readings())


def estimated_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each snapshot from the last two days is an estimate."""
    return backtest_estimate_classifier(
        Dataset(spark, data_dir).snapshots()
    ).predictions


def fossil_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's change in fossil production (MW) per MW of demand and per MW of wind and solar."""
    return fit_fossil_response(Dataset(spark, data_dir).readings())
