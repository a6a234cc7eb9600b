"""Model how each zone's fossil production responds to demand and to wind and solar output."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import fuel_sum, as_long
from zonewatt.operators.readings import get_hourly_readings
from zonewatt.schemas import FOSSIL, PRODUCTION, WIND_AND_SOLAR

_LIMB_BASE = 10**17


def fit_fossil_response(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit `fossil = intercept + a * demand + b * wind_and_solar` to each zone's hourly readings by least squares.

    A single aggregation computes the moments for all zones, and the normal equations are solved in closed form.
    Exact integer arithmetic ensures that singular systems are detected and yield nulls, and that an extreme
    outlier does not cause the other values to be lost to rounding.
    """
    # d = demand, w = wind and solar, f = fossil production. Two-letter columns hold their scaled covariances.
    variables = {
        "d": as_long("production_total")
        + F.col("import_total")
        - F.col("export_total"),
        "w": fuel_sum(PRODUCTION, WIND_AND_SOLAR),
        "f": fuel_sum(PRODUCTION, FOSSIL),
    }
    has_production = (F.col("production_total") > 0) & (fuel_sum(PRODUCTION) > 0)
    moments = (
        get_hourly_readings(
            readings.withColumns({**variables, "produces": has_production})
        )
        .filter("produces")
        .groupBy("zone")
        .agg(
            F.count("*").alias("n_hours"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                _scaled_covariance(x, y).alias(x + y)
                for x, y in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
    divisor = F.when(F.col("ff") != 0, _determinant("dd", "ww", "dw", "dw"))
    slopes = moments.withColumn("divisor", divisor).withColumns(
        {
            "per_demand_mw": F.try_divide(
                _determinant("df", "ww", "wf", "dw"), "divisor"
            ),
            "per_wind_solar_mw": F.try_divide(
                _determinant("wf", "dd", "df", "dw"), "divisor"
            ),
        }
    )
    return slopes.selectExpr(
        "zone",
        "n_hours",
        "mean_f - per_demand_mw * mean_d - per_wind_solar_mw * mean_w AS intercept_mw",
        "per_demand_mw",
        "per_wind_solar_mw",
        "try_divide(per_demand_mw * double(df) + per_wind_solar_mw * double(wf), double(ff)) AS r_squared",
    )


def _scaled_covariance(x: str, y: str) -> Column:
    """Return the covariance of two integer columns times the squared row count, as an exact integer."""
    decimal_x = F.col(x).cast("decimal(11)")
    decimal_y = F.col(y).cast("decimal(11)")
    return F.count("*") * F.sum(decimal_x * decimal_y) - F.sum(x).cast(
        "decimal(19)"
    ) * F.sum(y)


def _determinant(a: str, b: str, c: str, d: str) -> Column:
    """Compute `a * b - c * d` as a double, rounding only after subtracting, even if the products exceed 38 digits.

    Each factor is split into a high and a low limb. If the result also exceeds 38 digits, it is summed as doubles.
    """
    high = {
        name: f"CAST({name} div {_LIMB_BASE} AS decimal(18))" for name in (a, b, c, d)
    }
    low = {name: f"CAST({name} % {_LIMB_BASE} AS decimal(18))" for name in (a, b, c, d)}

    def limb_det(left: dict[str, str], right: dict[str, str]) -> str:
        return f"({left[a]} * {right[b]} - {left[c]} * {right[d]})"

    upper = limb_det(high, high)
    middle = f"({limb_det(high, low)} + {limb_det(low, high)})"
    lower = limb_det(low, low)
    exact = f"try_add(try_multiply(try_add(try_multiply({upper}, {_LIMB_BASE}), {middle}), {_LIMB_BASE}), {lower})"
    return F.expr(
        f"coalesce(double({exact}), (double({upper}) * {_LIMB_BASE} + {middle}) * {_LIMB_BASE} + {lower})"
    )
