"""Time series operators that avoid processing a key's entire history in a single task.

Each operator splits the series into time blocks, processes the blocks in parallel, and exchanges only
per-block summaries between adjacent blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonewatt.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
    utc_day,
)
from zonewatt.operators.skew import join_lookup
from zonewatt.workspace import ScratchTables

# Each block covers 2^14 consecutive offsets of a topic partition.
OFFSET_BLOCK_BITS = 14


def to_single_row_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Convert each row to a run of length one: `keys`, `value`, `first` and `last` position in `order`, and `n_rows`.

    `sealed` is set later, once a run is known to follow a different value and so cannot be extended backwards.
    """
    position = F.struct(*order)
    run_columns = {
        "value": value,
        "first": position,
        "last": position,
        "n_rows": F.lit(1),
        "sealed": F.lit(False),
    }
    return df.withColumns(run_columns).select(*keys, *run_columns)


def merge_runs(runs: DataFrame, keys: Sequence[str], *block_cols: Column) -> DataFrame:
    """Merge adjacent runs with the same non-null `value` within each key and block.

    `block_cols` must define contiguous ranges of the sort order. Call this with progressively larger blocks and
    finally with none, so each pass only processes the output of the previous one. `at_edge` flags the first and
    last run of a block. Only those can still be extended, so the others may be excluded from later passes.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    running_window = _cumulative_window(block_window)
    rows_before = (F.col("rows_so_far") - F.col("n_rows")).alias("rows_before")
    run_start = F.when(F.col("starts"), F.struct("first", "sealed", rows_before))
    return (
        runs.withColumn("block", F.struct(*block_cols) if block_cols else F.lit(0))
        .withColumns(
            {
                "starts": F.col("sealed")
                | ~F.equal_null("value", F.lag("value").over(block_window)),
                "rows_so_far": F.sum("n_rows").over(running_window),
            }
        )
        .withColumns(
            {
                "head": F.last(run_start, True).over(running_window),
                "next_starts": F.lead("starts").over(block_window),
            }
        )
        .filter("next_starts IS NOT FALSE")
        .select(
            *keys,
            "value",
            "head.first",
            "last",
            (F.col("rows_so_far") - F.col("head.rows_before")).alias("n_rows"),
            (F.col("head.sealed") | (F.col("head.rows_before") > 0)).alias("sealed"),
            ((F.col("head.rows_before") == 0) | F.isnull("next_starts")).alias(
                "at_edge"
            ),
        )
    )


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    block_levels: Sequence[Sequence[Column]],
    scratch: ScratchTables,
) -> DataFrame:
    """Find each key's runs of equal `value` in `order`, with their `first` and `last` position and `n_rows`.

    Grouping by value benefits from map-side aggregation and yields the runs directly, unless a value recurs after a
    different one. Only keys with such interleaved values are re-read and merged over the increasingly coarse
    `block_levels`. The result is backed by tables in `scratch`.
    """
    single_row_runs = scratch.save(
        to_single_row_runs(df, keys, order, value).drop("last")
    ).withColumn("last", F.col("first"))
    spans = single_row_runs.groupBy(*keys, "value").agg(
        F.min("first").alias("first"),
        F.max("first").alias("last"),
        F.count("*").alias("n_rows"),
    )
    key_window = Window.partitionBy(*keys).orderBy("first")
    overlaps = F.coalesce(F.lag("last").over(key_window) > F.col("first"), F.lit(False))
    key_has_overlap = F.max("overlaps").over(Window.partitionBy(*keys))
    spans = scratch.save(
        spans.withColumn("overlaps", overlaps).withColumn("tangled", key_has_overlap)
    )
    runs = join_lookup(
        single_row_runs,
        spans.filter("overlaps").select(*keys).distinct(),
        keys,
        "left_semi",
    )
    for block_cols in [*block_levels, []]:
        runs = merge_runs(runs, keys, *block_cols)
    columns = [*keys, "value", "first", "last", "n_rows"]
    return spans.filter("NOT tangled").select(columns).union(runs.select(columns))


def record_order_blocks(*prefix_cols: Column) -> list[list[Column]]:
    """Return block levels for runs in record order: offset ranges within one timestamp, then publish minutes."""
    publish_time = F.col("first.msg_time")
    offset = F.col("first.msg_offset")
    offset_block = [
        publish_time,
        F.col("first.msg_partition"),
        F.shiftright(offset, OFFSET_BLOCK_BITS),
    ]
    return [
        [*prefix_cols, *offset_block],
        [*prefix_cols, period_number(publish_time, MINUTE)],
    ]


def forward_fill(df: DataFrame, key: str, time_col: str, value: Column) -> DataFrame:
    """Return the latest non-null value as of each key and distinct timestamp, as a `known` (`time`, `value`) struct.

    Rows with the same timestamp are aggregated first, keeping the maximum value. Each timestamp is then filled
    from within its own minute, falling back to the value carried forward from earlier minutes.
    """
    per_timestamp = (
        df.groupBy(key, time_col)
        .agg(F.max(value).alias("value"))
        .withColumn("minute", period_number(time_col, MINUTE))
        .repartition(key, "minute")
    )
    latest_non_null = F.max(
        F.when(F.isnotnull("value"), F.struct(F.col(time_col).alias("time"), "value"))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = per_timestamp.groupBy(key, "minute").agg(
        F.max(latest_non_null).over(preceding_window).alias("carried")
    )
    return (
        per_timestamp.withColumn(
            "found",
            latest_non_null.over(
                _cumulative_window(Window.partitionBy(key, "minute").orderBy(time_col))
            ),
        )
        .join(carried_forward, [key, "minute"])
        .select(key, time_col, F.coalesce("found", "carried").alias("known"))
    )


def compute_rolling_aggregates(
    df: DataFrame, key: str, time_col: str, value_col: str, window_seconds: int
) -> DataFrame:
    """Compute `count`, `sum` and `max` of `value_col` over (t - window_seconds, t] per key and distinct timestamp t.

    Spark's sliding frames re-aggregate the whole window at every row, which is quadratic for a hot key. Instead,
    the series is split into window-sized blocks, so each window is a prefix of its own block plus a suffix of the
    previous block, and both are running aggregates. Rows with the same timestamp are aggregated first, so at
    one-second precision a task processes at most two rows per second of a block.
    """
    aggregates = {"count": F.sum, "sum": F.sum, "max": F.max}
    block_window = Window.partitionBy(key, "block")
    prefix_window = _cumulative_window(block_window.orderBy("at", F.desc("blocks_ago")))
    suffix_window = _cumulative_window(block_window.orderBy(F.desc("at"), "blocks_ago"))

    def build_running_aggregates(blocks_ago: int, window: WindowSpec) -> Column:
        in_block = F.col("blocks_ago") == blocks_ago
        return F.struct(
            *(
                agg_func(F.when(in_block, F.col(name))).over(window).alias(name)
                for name, agg_func in aggregates.items()
            )
        )

    return (
        df.groupBy(key, time_col)
        .agg(
            F.count("*").alias("count"),
            F.sum(value_col).alias("sum"),
            F.max(value_col).alias("max"),
        )
        .withColumn("blocks_ago", F.explode(F.lit([0, 1])))
        .withColumn(
            "at",
            F.unix_micros(time_col)
            + F.col("blocks_ago").cast("long") * (window_seconds * MICROS_PER_SECOND),
        )
        .withColumn(
            "block", F.col("at") - F.pmod("at", window_seconds * MICROS_PER_SECOND)
        )
        .withColumns(
            {
                "head": build_running_aggregates(0, prefix_window),
                "tail": build_running_aggregates(1, suffix_window),
            }
        )
        .filter(F.col("blocks_ago") == 0)
        .select(
            key,
            time_col,
            (F.col("head.count") + F.zeroifnull("tail.count")).alias("count"),
            (F.col("head.sum") + F.zeroifnull("tail.sum")).alias("sum"),
            F.greatest("head.max", "tail.max").alias("max"),
        )
    )


def compute_daily_integrals(
    samples: DataFrame, key: str, time_col: str, rate_cols: Sequence[str], max_hold: int
) -> DataFrame:
    """Integrate each of the integer `rate_cols` over time, in hours, per key and UTC `day`.

    Uses a zero-order hold: a sample applies until the key's next sample, capped at `max_hold` seconds, and the
    final sample has zero duration. Expects one sample per key and timestamp, so at one-second precision a day has
    at most 86,400. Samples are time-weighted within their day, and only a day's last sample looks ahead to the
    first sample of the key's next day.
    """
    if not 0 < max_hold <= DAY:
        raise ValueError("max_hold must be positive and at most a day")

    def get_hold_micros(start_col: str, next_time: Column) -> Column:
        return F.least(
            F.zeroifnull(micros_between(start_col, next_time)),
            F.lit(max_hold * MICROS_PER_SECOND),
        )

    def weight_by_duration(rate: str) -> Column:
        return F.col(rate).cast("decimal(10)") * F.col("held")

    daily = (
        samples.withColumn("day", utc_day(time_col))
        .withColumn(
            "held",
            get_hold_micros(
                time_col,
                F.lead(time_col).over(Window.partitionBy(key, "day").orderBy(time_col)),
            ),
        )
        .groupBy(key, "day")
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *(F.sum(weight_by_duration(rate)).alias(rate) for rate in rate_cols),
            *(F.max_by(rate, time_col).alias(f"last_{rate}") for rate in rate_cols),
        )
        .withColumn(
            "held",
            get_hold_micros(
                "last_time",
                F.lead("first_time").over(Window.partitionBy(key).orderBy("day")),
            ),
        )
    )

    # The last sample's hold may cross midnight, so each day contributes to both itself and the next day.
    is_same_day = F.col("days_on") == 0
    micros_to_midnight = DAY * MICROS_PER_SECOND - micros_between(
        period_start("last_time", DAY), "last_time"
    )
    hold_micros = F.when(is_same_day, F.least("held", micros_to_midnight)).otherwise(
        F.col("held") - micros_to_midnight
    )
    totals = {
        rate: F.sum(
            F.when(is_same_day, F.col(rate)).otherwise(0)
            + weight_by_duration(f"last_{rate}")
        )
        for rate in rate_cols
    }
    return (
        daily.withColumn("days_on", F.explode(F.lit([0, 1])))
        .withColumn("held", hold_micros)
        .filter(
            (F.col("held") > 0)
            | (is_same_day & (F.col("first_time") < F.col("last_time")))
        )
        .groupBy(key, F.date_add("day", "days_on").alias("day"))
        .agg(
            *(
                (total.cast("double") / (HOUR * MICROS_PER_SECOND)).alias(rate)
                for rate, total in totals.items()
            )
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
