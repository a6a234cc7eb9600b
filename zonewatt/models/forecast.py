"""Day-ahead forecast of each zone's hourly load."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.times import DAY, hour_of_day, is_weekend
from zonewatt.operators.periods import in_last_days
from zonewatt.operators.readings import get_hourly_load, repartition_by_zone
from zonewatt.workspace import materialize

log = logging.getLogger(__name__)

# Log residuals larger than this in magnitude are treated as bad data and not carried over to the next day.
MAX_RESIDUAL = 0.3


@dataclass(frozen=True)
class LoadModel:
    """log(load) = zone's hour-of-day median + weekday or weekend offset + `carry_over` * previous day's residual.

    `profiles` has one row per zone and uses medians to be robust to order-of-magnitude outliers. `carry_over`
    is the 24-hour autoregressive coefficient of the residuals, shared by all zones.
    """

    profiles: DataFrame
    carry_over: float

    @classmethod
    def fit(cls, load: DataFrame) -> "LoadModel":
        """Fit the model on `load`, which must have a positive `actual_mw` per `zone` and `hour_start`."""
        log_load = F.log("actual_mw")
        hour = hour_of_day("hour_start")
        weekend = is_weekend("hour_start")
        offset = log_load - F.col("typical")
        profiles = materialize(
            repartition_by_zone(load)
            .withColumn(
                "typical", F.median(log_load).over(Window.partitionBy("zone", hour))
            )
            .groupBy("zone")
            .agg(
                F.median("actual_mw").alias("median_mw"),
                F.map_from_entries(F.collect_set(F.struct(hour, "typical"))).alias(
                    "by_hour"
                ),
                F.zeroifnull(F.median(F.when(~weekend, offset))).alias("weekday_shift"),
                F.zeroifnull(F.median(F.when(weekend, offset))).alias("weekend_shift"),
            ),
            "load_profiles",
        )
        slope = (
            _with_residuals(load, profiles)
            .agg(F.regr_slope("surprise", "last_surprise"))
            .first()[0]
        )
        # Round off the floating-point noise caused by the nondeterministic order of a distributed sum.
        return cls(profiles, round(min(max(slope or 0.0, 0.0), 1.0), 6))

    def predict(self, load: DataFrame) -> DataFrame:
        """Add `forecast_mw` and the zone's `median_mw` to `load`, dropping zones not seen in training.

        Each forecast needs only the load from 24 hours earlier, so `actual_mw` may be null for future hours.
        """
        forecast = F.exp(
            F.col("expected") + self.carry_over * F.zeroifnull("last_surprise")
        )
        return _with_residuals(load, self.profiles).select(
            *load.columns, forecast.alias("forecast_mw"), "median_mw"
        )


class BacktestResult(NamedTuple):
    """Test-period forecasts, with the median relative error of the model and of a per-zone median baseline."""

    forecasts: DataFrame
    error: float | None
    baseline_error: float | None


def backtest_load_forecast(readings: DataFrame, test_days: int = 2) -> BacktestResult:
    """Train on `readings`, holding out the last `test_days` days for evaluation."""
    actuals = get_hourly_load(readings).select(
        "zone", "hour_start", F.col("consumption_total").alias("actual_mw")
    )
    load = materialize(actuals, "hourly_load")
    is_test = in_last_days(load, "hour_start", test_days)
    forecasts = LoadModel.fit(load.filter(~is_test)).predict(load).filter(is_test)
    errors = forecasts.agg(
        _median_relative_error("forecast_mw"), _median_relative_error("median_mw")
    ).first()
    log.info(
        "Median relative error on the test days: %s; with each zone's median load: %s",
        *errors
    )
    return BacktestResult(forecasts.drop("median_mw"), *errors)


def _with_residuals(load: DataFrame, profiles: DataFrame) -> DataFrame:
    median_log_load = F.coalesce(
        F.col("by_hour")[hour_of_day("hour_start")], F.log("median_mw")
    )
    offset = F.when(is_weekend("hour_start"), F.col("weekend_shift")).otherwise(
        F.col("weekday_shift")
    )
    residual = F.log("actual_mw") - F.col("expected")
    lag_window = (
        Window.partitionBy("zone")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-DAY, -DAY)
    )
    return (
        load.join(profiles, "zone")
        .withColumn("expected", median_log_load + offset)
        .withColumn("surprise", F.when(F.abs(residual) <= MAX_RESIDUAL, residual))
        .withColumn("last_surprise", F.max("surprise").over(lag_window))
    )


def _median_relative_error(prediction_column: str) -> Column:
    return F.percentile_approx(
        F.abs(F.col(prediction_column) / F.col("actual_mw") - 1), 0.5
    )
