"""Test the bucketed time series operators against naive loops over a dense series of readings."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_df, make_reading
from tests.compare import to_sorted_rows
from zonewatt.operators.series import forward_fill, compute_rolling_aggregates
from zonewatt.reports.polling import find_stale_feed_periods
from zonewatt.schemas import LIVE_SCHEMA, POLL_TIME


@pytest.fixture(scope="module")
def line():
    """Return one zone's readings in time order. Many share a timestamp or a minute, and values often repeat."""
    rng = Random(0)
    times = [
        timestamp_at(minutes=rng.randrange(40), seconds=rng.choice([0, 0, 0.5, 30, 59]))
        for _ in range(900)
    ]
    ids = [f"{rng.randrange(3):02x}-{i:03d}" for i in range(len(times))]
    loads = rng.choices([1, 2, 3], weights=[40, 2, 1], k=len(times))
    sorted_keys = sorted(zip(times, ids))
    return [
        make_reading(0, time=time, id=reading_id, consumption_total=load)
        for (time, reading_id), load in zip(sorted_keys, loads)
    ]


def test_brief_change_ends_stale_period_even_if_values_revert(spark, line):
    runs = [
        list(run) for _, run in groupby(line, key=lambda row: row["consumption_total"])
    ]
    expected = [
        (
            "AA",
            run[0]["id"],
            run[0][POLL_TIME],
            run[-1][POLL_TIME],
            len(run),
            run[0]["consumption_total"],
        )
        for run in runs
        if run[-1][POLL_TIME] - run[0][POLL_TIME] >= timedelta(seconds=60)
    ]
    assert len(expected) > 5
    assert to_sorted_rows(
        find_stale_feed_periods(make_df(spark, line, LIVE_SCHEMA), at_least=60)
    ) == sorted(expected)


def test_rolling_window_is_start_exclusive_and_end_inclusive(spark, line):
    expected = []
    for window_end in sorted({row[POLL_TIME] for row in line}):
        loads = [
            row["consumption_total"]
            for row in line
            if window_end - timedelta(seconds=90) < row[POLL_TIME] <= window_end
        ]
        expected.append(("AA", window_end, len(loads), sum(loads), max(loads)))
    aggregates_df = compute_rolling_aggregates(
        make_df(spark, line, LIVE_SCHEMA), "zone", POLL_TIME, "consumption_total", 90
    )
    assert to_sorted_rows(aggregates_df) == expected


def test_forward_fill_spans_minutes_with_only_null_values(spark, line):
    expected = []
    for time in sorted({row[POLL_TIME] for row in line}):
        peak_ids = [
            row["id"]
            for row in line
            if row["consumption_total"] == 3 and row[POLL_TIME] <= time
        ]
        expected.append((time, peak_ids[-1] if peak_ids else None))
    peak_id_col = F.when(F.col("consumption_total") == 3, F.col("id"))
    filled_df = forward_fill(
        make_df(spark, line, LIVE_SCHEMA), "zone", POLL_TIME, peak_id_col
    )
    assert to_sorted_rows(filled_df.select(POLL_TIME, "known.value")) == expected
