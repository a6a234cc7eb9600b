"""Test the approximate reports against exact ranks and counts."""

import math
from collections import defaultdict

import pytest

from tests.compare import to_sorted_dicts, to_sorted_rows
from zonewatt.plans import messages, readings
from zonewatt.plans.dataset import Dataset


def assert_within_rank_tolerance(estimate, percentile, values):
    """Assert that `estimate` is in `values` and ranks within 0.5 percentage points of `percentile`."""
    min_rank = math.floor((percentile - 0.5) * len(values) / 100)
    max_rank = math.ceil((percentile + 0.5) * len(values) / 100)
    assert estimate in sorted(values)[max(min_rank, 1) - 1 : max_rank]


def test_load_quantiles(spark, data_dir):
    loads_by_zone = defaultdict(list)
    for zone, load in to_sorted_rows(
        Dataset(spark, data_dir).readings(), "zone", "consumption_total"
    ):
        loads_by_zone[zone].append(load)
        loads_by_zone[None].append(load)
    rows = to_sorted_dicts(readings.approx_load_quantiles(spark, data_dir))
    assert len(rows) == len(loads_by_zone)
    for row in rows:
        assert row["n_readings"] == len(loads_by_zone[row["zone"]])
        for percentile in (5, 50, 95, 99):
            assert_within_rank_tolerance(
                row[f"p{percentile:02d}_mw"], percentile, loads_by_zone[row["zone"]]
            )


def test_publish_delay_quantiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for publish_time, snapshot_time in to_sorted_rows(
        Dataset(spark, data_dir).messages(), "msg_time", "snapshot_time"
    ):
        if snapshot_time:
            hour = publish_time.replace(minute=0, second=0, microsecond=0)
            delays_by_hour[hour].append(
                math.floor((publish_time - snapshot_time).total_seconds())
            )
    rows = to_sorted_dicts(messages.approx_publish_delay(spark, data_dir))
    assert len(rows) == len(delays_by_hour)
    for row in rows:
        exact_delays = delays_by_hour[row["publish_hour"]]
        assert (row["n_messages"], row["max_seconds"]) == (
            len(exact_delays),
            max(exact_delays),
        )
        for percentile in (50, 90, 99):
            assert_within_rank_tolerance(
                row[f"p{percentile}_seconds"], percentile, exact_delays
            )


def test_distinct_counts(spark, data_dir):
    messages_by_day = defaultdict(list)
    for row in to_sorted_dicts(
        Dataset(spark, data_dir)
        .messages()
        .select("msg_time", "id", "zone", "snapshot_time")
    ):
        messages_by_day[row["msg_time"].date()].append(row)
        messages_by_day[None].append(row)
    rows = to_sorted_dicts(messages.approx_distinct_counts(spark, data_dir))
    assert len(rows) == len(messages_by_day)
    for row in rows:
        day_messages = messages_by_day[row["publish_day"]]
        snapshot_keys = {
            (message["zone"], message["snapshot_time"])
            for message in day_messages
            if message["snapshot_time"]
        }
        assert row["n_messages"] == len(day_messages)
        assert row["approx_polls"] == pytest.approx(
            len({message["id"] for message in day_messages}), rel=0.03, abs=2
        )
        assert row["approx_snapshots"] == pytest.approx(
            len(snapshot_keys), rel=0.03, abs=2
        )
