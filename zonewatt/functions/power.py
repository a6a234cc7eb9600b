"""Arithmetic on MW values. Sums are 64-bit, and threshold checks use integer arithmetic."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewatt.schemas import FUELS, SIDES, Side


def as_long(column: str) -> Column:
    """Cast the column to a 64-bit integer to avoid arithmetic overflow."""
    return F.col(column).cast("long")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of `columns`."""
    return reduce(operator.add, columns)


def fuel_sum(side: Side, fuels: Sequence[str] = FUELS) -> Column:
    """Sum a reading's MW values for `fuels` on the given side. Defaults to all ten fuels."""
    return F.expr(" + ".join(f"bigint({column})" for column in side.columns(fuels)))


def positive_fuel_sum(side: Side, fuels: Sequence[str] = FUELS) -> Column:
    """Sum MW values like `fuel_sum`, treating negative values as 0."""
    return F.expr(
        " + ".join(f"greatest({column}, 0L)" for column in side.columns(fuels))
    )


def unpivot_fuels(build_select_list: Callable[[Side, str], str]) -> Column:
    """Unpivot a reading into twenty rows with `side`, `fuel` and the SQL expressions from `build_select_list`."""
    pairs = [(side, fuel) for side in SIDES for fuel in FUELS]
    structs = (
        f"struct('{side.name}' AS side, '{fuel}' AS fuel, {build_select_list(side, fuel)})"
        for side, fuel in pairs
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def exceeds_tolerance(
    difference: Column, baseline: Column, *, mw: int, percent: int
) -> Column:
    """Return whether the absolute difference exceeds both `mw` and `percent` percent of the absolute baseline."""
    abs_difference = F.abs(difference.cast("long"))
    return (abs_difference > mw) & (
        abs_difference * 100 > F.abs(baseline.cast("long")) * percent
    )


def trend_aggregates() -> list[Column]:
    """Return aggregate expressions for the reading count and the mean, min and max consumption and production."""
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max}
    return [F.count("*").alias("n_readings")] + [
        agg_func(f"{side.name}_total").alias(f"{name}_{side.name}")
        for side in SIDES
        for name, agg_func in agg_funcs.items()
    ]
