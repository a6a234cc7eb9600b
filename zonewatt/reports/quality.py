"""Whether the figures can be trusted: gaps, sums that do not add up, estimates and revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.power import (
    sum_columns,
    exceeds_tolerance,
    fuel_sum,
    percentage,
    unpivot_fuels,
    as_long,
)
from zonewatt.functions.times import MINUTE, period_number
from zonewatt.operators.series import record_order_blocks, value_runs
from zonewatt.operators.snapshots import SNAPSHOT_KEY, filter_has_snapshot_time
from zonewatt.schemas import (
    CONSUMPTION,
    FOSSIL_FREE,
    POLL_ORDER,
    POLL_TIME,
    PRODUCTION,
    RENEWABLE,
    TOTALS,
)
from zonewatt.workspace import ScratchTables

# Each share that the service reports: the field that holds it, and the fuels that it counts.
_REPORTED_SHARES = {
    "renewable": ("renewablePercentage", RENEWABLE),
    "fossil_free": ("fossilFreePercentage", FOSSIL_FREE),
}


def compute_fuel_completeness(snapshots: DataFrame) -> DataFrame:
    """Per zone, side and fuel: how often the figure was absent, null, zero, negative or positive.

    The stores write 0 for all of the first three, so only the messages can tell them apart.
    """
    by_fuel = unpivot_fuels(
        lambda side, fuel: f"map_contains_key({side.field}, '{fuel}') IS TRUE AS listed, "
        f"{side.field}['{fuel}'] AS mw"
    )
    listed, mw = F.col("listed"), F.col("mw")
    return (
        snapshots.select("zone", by_fuel)
        .groupBy("zone", "side", "fuel")
        .agg(
            F.count_if(~listed).alias("n_absent"),
            F.count_if(listed & mw.isNull()).alias("n_null"),
            F.count_if(mw == 0).alias("n_zero"),
            F.count_if(mw < 0).alias("n_negative"),
            F.count_if(mw > 0).alias("n_positive"),
        )
    )


def find_unbalanced_readings(
    readings: DataFrame, mw: int = 10, percent: int = 1
) -> DataFrame:
    """The readings whose totals miss each other, or their fuels, by more than both `mw` and `percent`.

    `balance_gap` is production plus imports less exports and consumption. The other two gaps are a side's total
    less its ten fuels. `n_failed` counts the gaps that are too large.
    """
    supply = as_long("production_total") + F.col("import_total") - F.col("export_total")
    gaps = {
        "balance_gap": (supply - F.col("consumption_total"), "consumption_total"),
        "consumption_gap": (
            F.col("consumption_total") - fuel_sum(CONSUMPTION),
            "consumption_total",
        ),
        "production_gap": (
            F.col("production_total") - fuel_sum(PRODUCTION),
            "production_total",
        ),
    }
    failures = (
        exceeds_tolerance(F.col(name), F.col(base), mw=mw, percent=percent).cast("int")
        for name, (_, base) in gaps.items()
    )
    # A one-row generator keeps the filter from repeating the sums, in a method too large for the JIT.
    computed_once = F.inline(
        F.array(F.struct(*(gap.alias(name) for name, (gap, _) in gaps.items())))
    )
    return (
        readings.select("*", computed_once)
        .select("id", "zone", POLL_TIME, *gaps, sum_columns(failures).alias("n_failed"))
        .filter(F.col("n_failed") > 0)
    )


def check_reported_shares(snapshots: DataFrame) -> DataFrame:
    """Per zone, the clean shares that the service reports beside those that its own fuel figures give.

    Reported shares are whole percentages, so `n_off` counts only differences of more than one point.
    """
    metrics = {
        metric: F.struct(
            F.col(field).alias("reported"), fuel_sum(CONSUMPTION, fuels).alias("part")
        )
        for metric, (field, fuels) in _REPORTED_SHARES.items()
    }
    reported = F.col("share.reported")
    part = F.col("share.part")
    whole = F.col("whole")
    off_by_over_a_point = (
        F.abs(reported.cast("decimal(10)") * whole - part * 100) > whole
    )
    return (
        snapshots.withColumns({"whole": fuel_sum(CONSUMPTION), **metrics})
        .unpivot(["zone", "whole"], list(metrics), "metric", "share")
        .filter(reported.isNotNull() & (whole > 0))
        .groupBy("zone", "metric")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.avg(reported).alias("avg_reported"),
            F.avg(percentage(part, whole)).alias("avg_computed"),
            F.count_if(off_by_over_a_point).alias("n_off"),
        )
    )


def estimate_error(messages: DataFrame) -> DataFrame:
    """Per zone and method, how far the last estimate of an hour's consumption was from its last measurement.

    A positive `bias_mw` means that the method guesses too high. Hours that lack either figure are left out.
    """

    def last_where(condition: Column) -> Column:
        return F.max(
            F.when(
                condition,
                F.struct(*POLL_ORDER, "consumption_total", "estimationMethod"),
            )
        )

    error = as_long("estimate.consumption_total") - F.col(
        "measurement.consumption_total"
    )
    return (
        filter_has_snapshot_time(messages)
        .filter(F.isnotnull("powerConsumptionTotal"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            last_where(F.col("isEstimated")).alias("estimate"),
            last_where(~F.col("isEstimated")).alias("measurement"),
        )
        .filter(error.isNotNull())
        .groupBy("zone", F.col("estimate.estimationMethod").alias("method"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias_mw"),
            F.avg(F.abs(error)).alias("mean_abs_error_mw"),
            F.max(F.abs(error)).alias("max_abs_error_mw"),
        )
    )


def revision_history(messages: DataFrame) -> DataFrame:
    """Every version of each snapshot's totals and flag, with the period in which it was the known one.

    A flood of repeated polls or replays is folded where it lies, and never meets in one task.
    """
    first = F.col("first")
    blocks = [
        *record_order_blocks(first[POLL_TIME], first["id"]),
        [period_number(first[POLL_TIME], MINUTE)],
    ]
    in_order = Window.partitionBy(*SNAPSHOT_KEY).orderBy(first)
    version = F.struct("isEstimated", *TOTALS)
    scratch = ScratchTables(messages.sparkSession, "revisions")
    return value_runs(
        filter_has_snapshot_time(messages),
        SNAPSHOT_KEY,
        POLL_ORDER,
        version,
        blocks,
        scratch,
    ).select(
        *SNAPSHOT_KEY,
        F.row_number().over(in_order).alias("version_no"),
        first[POLL_TIME].alias("valid_from"),
        F.lead(first[POLL_TIME]).over(in_order).alias("valid_to"),
        F.col("n_rows").alias("n_messages"),
        F.col("value.isEstimated").alias("is_estimated"),
        *(f"value.{total}" for total in TOTALS),
    )
