"""Tell estimated from measured figures, for the stored readings that no longer carry the flag."""

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import positive_fuel_sum
from zonewatt.operators.periods import in_last_days
from zonewatt.operators.snapshots import SNAPSHOT_KEY
from zonewatt.schemas import MEASURES, SIDES, Side
from zonewatt.workspace import materialize

log = logging.getLogger(__name__)

# The clues, and the levels at which the model may change its mind about each.
_FEATURE_THRESHOLDS = {
    "consumption_excess": (25, 50, 100, 150, 200, 250, 350),
    "production_excess": (25, 50, 100, 150, 200, 250, 350),
    "estimate_rate": (0.01, 0.1, 0.25, 0.5, 0.9),
}


@dataclass(frozen=True)
class EstimateClassifier:
    """Logistic regression on step functions of three clues.

    An estimate puts more of the power under the fuel `unknown` than the same zone's measurements do; the
    excess is taken for both sides, in basis points. And some zones estimate far more often than others.
    `zone_norms` holds what is usual for each zone, and `overall_norms` stands in for a zone without history.
    """

    zone_norms: DataFrame
    overall_norms: dict[str, float]
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, readings: DataFrame) -> "EstimateClassifier":
        """Learn from readings that have a non-null `is_estimated`.

        The cluster counts the readings for every combination of steps. The regression is fitted to those few
        hundred counts in a fixed order, so its cost does not grow with the data and its result repeats.
        """
        estimated = F.col("is_estimated")
        norms = {"estimate_rate": F.avg(estimated.cast("int"))} | {
            f"usual_{side.name}": F.avg(F.when(~estimated, _unknown_share(side)))
            for side in SIDES
        }
        aggregates = [norm.alias(name) for name, norm in norms.items()]
        by_zone = materialize(readings.groupBy("zone").agg(*aggregates), "zone_norms")
        overall = readings.agg(*aggregates).fillna(0.0).first().asDict()
        if overall["estimate_rate"] in (0, 1):
            odds = readings.count() + 1
            return cls(
                by_zone,
                overall,
                math.log(odds if overall["estimate_rate"] else 1 / odds),
                (),
            )
        counts = (
            _with_threshold_features(readings, by_zone, overall)
            .groupBy("steps", _label())
            .count()
        )
        cells = materialize(
            counts.repartition(1).sortWithinPartitions("steps", "label"), "step_counts"
        )
        regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
        fitted = regression.fit(cells.withColumn("features", array_to_vector("steps")))
        return cls(
            by_zone, overall, fitted.intercept, tuple(map(float, fitted.coefficients))
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add the `probability` that a reading is an estimate, from its zone and its fuels alone."""
        terms = (
            F.col("steps")[index] * weight for index, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        steps = _with_threshold_features(readings, self.zone_norms, self.overall_norms)
        return steps.select(*readings.columns, probability.alias("probability"))


class BacktestResult(NamedTuple):
    """Probabilities for the test days beside the true flags, and the area under their ROC curve."""

    predictions: DataFrame
    area_under_roc: float


def backtest_estimate_classifier(
    snapshots: DataFrame, test_days: int = 2
) -> BacktestResult:
    """Train on all but the last `test_days` days of the flagged `snapshots`, and classify those."""
    flagged = snapshots.select(
        *SNAPSHOT_KEY, *MEASURES, F.col("isEstimated").alias("is_estimated")
    )
    labelled = materialize(
        flagged.filter(F.isnotnull("is_estimated")), "labelled_snapshots"
    )
    is_test = in_last_days(labelled, "snapshot_time", test_days)
    predictions = EstimateClassifier.fit(labelled.filter(~is_test)).predict(
        labelled.filter(is_test)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area = evaluator.evaluate(predictions.select("probability", _label()))
    log.info("Area under the ROC curve on the test days: %.4f", area)
    return BacktestResult(
        predictions.select(*SNAPSHOT_KEY, "is_estimated", "probability"), area
    )


def _label() -> Column:
    return F.col("is_estimated").cast("double").alias("label")


def _unknown_share(side: Side) -> Column:
    """In whole basis points, because a sum of integers does not depend on the order of its terms."""
    return F.floor(
        F.try_divide(
            positive_fuel_sum(side, ["unknown"]) * 10_000, positive_fuel_sum(side)
        )
    )


def _with_threshold_features(
    readings: DataFrame, zone_norms: DataFrame, overall_norms: dict[str, float]
) -> DataFrame:
    excesses = {
        f"{side.name}_excess": F.zeroifnull(
            _unknown_share(side) - F.col(f"usual_{side.name}")
        )
        for side in SIDES
    }
    steps = (
        F.expr(f"int({clue} >= {level})")
        for clue, levels in _FEATURE_THRESHOLDS.items()
        for level in levels
    )
    normed = readings.join(zone_norms, "zone", "left").fillna(overall_norms)
    return normed.withColumns(excesses).withColumn("steps", F.array(*steps))
