"""Model tests: holdout accuracy, agreement with brute-force references and data leakage checks."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import INT_MAX
from tests.builders import timestamp_at, make_df, make_reading
from tests.compare import assert_results_equal, to_sorted_dicts, to_sorted_rows
from zonewatt.models.anomalies import score_anomalies
from zonewatt.models.clusters import cluster_zones
from zonewatt.models.estimates import backtest_estimate_classifier
from zonewatt.models.forecast import backtest_load_forecast
from zonewatt.models.fossil_response import fit_fossil_response
from zonewatt.plans.dataset import Dataset
from zonewatt.schemas import FOSSIL, FUELS, LIVE_SCHEMA, POLL_TIME, PRODUCTION


def to_pandas(df):
    return pd.DataFrame(to_sorted_dicts(df))


def get_latest_per_hour(readings_df):
    rows = to_pandas(readings_df).sort_values([POLL_TIME, "id"])
    return (
        rows.assign(hour_start=rows[POLL_TIME].dt.floor("h"))
        .groupby(["zone", "hour_start"])
        .tail(1)
    )


def test_forecast_beats_zone_median_baseline_without_last_day_leakage(
    spark, sample_dir
):
    readings_df = Dataset(spark, sample_dir).readings()
    hourly_load = get_latest_per_hour(readings_df).query("consumption_total > 0")
    last_day = hourly_load.hour_start.max().floor("D")
    is_test = hourly_load.hour_start >= last_day - pd.Timedelta(days=1)
    train_medians = hourly_load[~is_test].groupby("zone").consumption_total.median()

    backtest = backtest_load_forecast(readings_df)
    forecasts = to_pandas(backtest.forecasts)
    assert (
        len(forecasts)
        == (is_test & hourly_load.zone.isin(train_medians.index)).sum()
        > 500
    )
    error = (forecasts.forecast_mw / forecasts.actual_mw - 1).abs().median()
    baseline_error = (
        (forecasts.zone.map(train_medians) / forecasts.actual_mw - 1).abs().median()
    )
    assert error < 0.4 * baseline_error
    assert (backtest.error, backtest.baseline_error) == pytest.approx(
        (error, baseline_error), rel=0.02
    )

    scale_factor = F.when(F.col(POLL_TIME) >= last_day.to_pydatetime(), 1.1).otherwise(
        1
    )
    perturbed_df = readings_df.withColumn(
        "consumption_total", (F.col("consumption_total") * scale_factor).cast("int")
    )
    assert list(
        to_pandas(backtest_load_forecast(perturbed_df).forecasts).forecast_mw
    ) == list(forecasts.forecast_mw)


def test_forecasts_are_finite_on_edge_case_data(spark, awkward_dir):
    forecasts = to_pandas(
        backtest_load_forecast(Dataset(spark, awkward_dir).readings()).forecasts
    )
    assert len(forecasts) and np.isfinite(forecasts.forecast_mw).all()


def test_anomaly_scoring_flags_order_of_magnitude_outliers(spark, sample_dir):
    scores = to_pandas(score_anomalies(Dataset(spark, sample_dir).readings()))
    scores = scores[scores.groupby("zone").zone.transform("size") >= 24]
    log_deviation = np.log(
        scores.actual_mw / scores.groupby("zone").actual_mw.transform("median")
    ).abs()
    is_outlier = log_deviation > math.log(5)
    assert is_outlier.any() and scores.is_anomaly[is_outlier].all()
    assert scores.is_anomaly[~is_outlier].mean() < 0.002
    assert scores.score.median() < 0.4 * log_deviation.median()


def test_expected_load_is_leave_one_out_peer_median(spark, awkward_dir):
    scores = to_pandas(score_anomalies(Dataset(spark, awkward_dir).readings()))
    scores = scores.assign(
        hour=scores.hour_start.dt.hour, weekend=scores.hour_start.dt.dayofweek >= 5
    )
    for row in scores.itertuples():
        same_zone = scores[scores.zone == row.zone].drop(row.Index)
        same_hour = same_zone[same_zone.hour == row.hour]
        same_hour_and_day_type = same_hour[same_hour.weekend == row.weekend]
        peers = next(
            (group for group in (same_hour_and_day_type, same_hour) if len(group) >= 3),
            same_zone,
        )
        assert row.expected_mw == peers.actual_mw.median()


def test_single_reading_zone_falls_back_to_cross_zone_baseline(spark):
    rows = [
        make_reading(hour, time=timestamp_at(hour), consumption_total=50)
        for hour in (0, 1)
    ]
    scores_df = score_anomalies(
        make_df(
            spark, [*rows, make_reading(2, "BB", consumption_total=900)], LIVE_SCHEMA
        )
    )
    assert to_sorted_rows(scores_df, "zone", "expected_mw", "is_anomaly")[-1] == (
        "BB",
        50,
        True,
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    readings_df = Dataset(spark, data_dir).readings()
    production = (
        to_pandas(readings_df)
        .set_index("zone")[PRODUCTION.columns()]
        .clip(lower=0)
        .groupby("zone")
        .sum()
    )
    profiles = (
        production.div(production.sum(axis=1), axis=0).dropna().set_axis(FUELS, axis=1)
    )
    clusters = (
        to_pandas(cluster_zones(readings_df)).set_index("zone").loc[profiles.index]
    )
    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert list(clusters.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (clusters.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert list(clusters.top_fuel) == list(profiles[sorted(FUELS)].idxmax(axis=1))


def test_identical_profiles_share_cluster_with_few_zones(spark):
    rows = [
        make_reading(1, "A", prod_wind=1, prod_coal=1),
        make_reading(2, "B", prod_wind=7, prod_coal=7, prod_oil=-3),
    ]
    rows += [make_reading(3, "C", prod_gas=1), make_reading(4, "idle")]
    zone_a, zone_b, zone_c = to_sorted_dicts(
        cluster_zones(make_df(spark, rows, LIVE_SCHEMA))
    )
    assert zone_a["cluster_id"] == zone_b["cluster_id"] != zone_c["cluster_id"]
    assert (zone_a["top_fuel"], zone_a["distance"]) == ("coal", 0)


def test_classifier_ranks_estimated_above_measured_without_label_leakage(
    spark, sample_dir
):
    snapshots_df = Dataset(spark, sample_dir).snapshots()
    backtest = backtest_estimate_classifier(snapshots_df)
    predictions = to_pandas(backtest.predictions)
    estimated_probs, measured_probs = (
        predictions.probability[predictions.is_estimated == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(estimated_probs[:, None] - measured_probs).mean() + 1) / 2
    assert auc > 0.9 and backtest.area_under_roc == pytest.approx(auc, abs=0.005)
    assert predictions.snapshot_time.dt.date.nunique() == 2

    is_test = F.col("snapshot_time") >= predictions.snapshot_time.min().to_pydatetime()
    flipped_backtest = backtest_estimate_classifier(
        snapshots_df.withColumn("isEstimated", F.col("isEstimated") != is_test)
    )
    assert list(to_pandas(flipped_backtest.predictions).probability) == list(
        predictions.probability
    )


@pytest.mark.parametrize("flag", ["isEstimated", "false"])
def test_classifier_scores_every_holdout_snapshot(spark, awkward_dir, flag):
    snapshots_df = (
        Dataset(spark, awkward_dir).snapshots().withColumn("isEstimated", F.expr(flag))
    )
    is_test = F.col("snapshot_time") >= timestamp_at(days=7)
    predictions = to_pandas(
        backtest_estimate_classifier(
            snapshots_df.where(is_test | (F.col("zone") != "BB"))
        ).predictions
    )
    assert (
        len(predictions)
        == snapshots_df.where(is_test & F.isnotnull("isEstimated")).count()
    )
    assert predictions.probability.between(0, 1).all() and "BB" in set(predictions.zone)


def fit_exact_least_squares(hourly_readings):
    """Fit ordinary least squares using Gram-Schmidt orthogonalization and exact rational arithmetic."""

    def mean_center(column):
        values = np.array([Fraction(int(value)) for value in column])
        return values - values.mean(), values.mean()

    demand, mean_demand = mean_center(
        hourly_readings.production_total
        + hourly_readings.import_total
        - hourly_readings.export_total
    )
    wind_solar, mean_wind_solar = mean_center(
        hourly_readings.prod_wind + hourly_readings.prod_solar
    )
    fossil, mean_fossil = mean_center(
        hourly_readings[PRODUCTION.columns(FOSSIL)].sum(axis=1)
    )
    try:
        orthogonal = wind_solar - demand * (wind_solar @ demand) / (demand @ demand)
        wind_solar_coef = (fossil @ orthogonal) / (orthogonal @ orthogonal)
        demand_coef = ((fossil - wind_solar_coef * wind_solar) @ demand) / (
            demand @ demand
        )
        residuals = fossil - demand_coef * demand - wind_solar_coef * wind_solar
        r_squared = 1 - (residuals @ residuals) / (fossil @ fossil)
    except ZeroDivisionError:
        return [None] * 4
    intercept = (
        mean_fossil - demand_coef * mean_demand - wind_solar_coef * mean_wind_solar
    )
    return [
        float(value) for value in (intercept, demand_coef, wind_solar_coef, r_squared)
    ]


def assert_matches_exact_fit(readings_df):
    hourly_readings = get_latest_per_hour(readings_df)
    hourly_readings = hourly_readings[
        (hourly_readings.production_total > 0)
        & (hourly_readings[PRODUCTION.columns()].sum(axis=1) > 0)
    ]
    fits_df = fit_fossil_response(readings_df)
    expected = [
        [zone, len(rows), *fit_exact_least_squares(rows)]
        for zone, rows in hourly_readings.groupby("zone")
        if len(rows) >= 24
    ]
    assert_results_equal(
        fits_df,
        pa.Table.from_pylist([dict(zip(fits_df.columns, row)) for row in expected]),
    )


def test_fossil_response_matches_exact_least_squares_fit(spark, data_dir):
    assert_matches_exact_fit(Dataset(spark, data_dir).readings())


def test_fossil_response_distinguishes_degenerate_from_nearly_degenerate_fits(spark):
    step = INT_MAX // 100
    scenarios = {
        "collinear": lambda hour: (3 * step * hour + 1, step * hour, hour * hour),
        "nearly collinear": lambda hour: (
            3 * step * hour + 1,
            step * hour + (hour == 7),
            hour * hour,
        ),
        "constant fossil": lambda hour: (hour + 1, hour * hour, 5),
        "no wind": lambda hour: (hour + 1, 0, hour),
    }
    rows = [
        make_reading(
            hour,
            zone,
            timestamp_at(hour),
            **dict(
                zip(("production_total", "prod_wind", "prod_gas"), make_measures(hour))
            )
        )
        for zone, make_measures in scenarios.items()
        for hour in range(1, 31)
    ]
    assert_matches_exact_fit(make_df(spark, rows, LIVE_SCHEMA))
