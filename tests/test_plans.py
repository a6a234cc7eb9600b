"""Test the physical plan properties that determine whether the jobs scale."""

import inspect
import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from zonewatt import workspace
from zonewatt.operators.messages import flatten_records
from zonewatt.operators.skew import join_lookup, join_salted
from zonewatt.plans import readings
from zonewatt.plans.catalog import QUERIES
from zonewatt.plans.dataset import Dataset
from zonewatt.reports.quality import revision_history
from zonewatt.session import default_settings

READING_REPORTS = [
    name for name, query in QUERIES.items() if inspect.getmodule(query) is readings
]
PARSING_REPORTS = [
    "dedupe_snapshots",
    "border_flows",
    "border_mirror_check",
    "estimate_error",
    "poll_outcomes",
    "reported_share_check",
    "schema_drift_report",
    "store_reconciliation",
    "topic_delivery_audit",
]
# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_executed_plan(df):
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


def test_flatten_runs_in_one_stage_and_reads_only_value_column(spark, sample_dir):
    plan = get_plan(flatten_records(Dataset(spark, sample_dir).records()))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


@pytest.mark.parametrize("name", PARSING_REPORTS)
def test_json_is_parsed_in_one_plan_node(spark, awkward_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert sum("from_json(StructField(items" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", READING_REPORTS)
def test_reports_push_down_filters_and_never_shuffle_raw_rows_by_zone_alone(
    spark, sample_dir, name
):
    plan = get_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    for stage in plan.split("Exchange "):
        if "live_readings" in stage:
            assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(zone\)", stage)
            if re.match(r"hashpartitioning\(zone#\d+, \d+\)|SinglePartition", stage):
                assert re.search("partial_|WindowGroupLimit .* Partial", stage)


def test_hourly_reading_selection_prunes_unused_columns(spark, sample_dir):
    plan = get_plan(readings.daily_peak_load(spark, sample_dir))
    assert (
        "ReadSchema: struct<id:string,zone:string,getdatadatetime:timestamp,consumption_total:int>"
        in plan
    )


def test_flatten_parses_only_required_fields(spark, sample_dir):
    plan = get_plan(flatten_records(Dataset(spark, sample_dir).records()))
    assert "powerImportTotal" in plan and "powerImportBreakdown" not in plan


def capture_intermediate_plans(run):
    """Call `run` and return the physical plan of each intermediate table it writes."""
    with patch.object(
        workspace, "_write_and_read", wraps=workspace._write_and_read
    ) as write_spy:
        run()
    return [get_plan(call.args[0]) for call in write_spy.call_args_list]


def test_revision_history_shuffles_twice_and_pre_aggregates_before_first_shuffle(
    spark, sample_dir
):
    parse_plan, spans_plan = capture_intermediate_plans(
        lambda: revision_history(Dataset(spark, sample_dir).messages())
    )
    assert "Exchange" not in parse_plan and spans_plan.count("Exchange") == 2
    assert "partial_count" in spans_plan.rpartition("Exchange")[2]


def test_backfill_aggregates_duplicate_ids_before_any_join(spark, sample_dir):
    with default_settings(spark, LARGE_DATA_CONF):
        (plan,) = capture_intermediate_plans(
            lambda: QUERIES["live_backfill_from_archive"](spark, sample_dir)
        )
    (archive_stage,) = (
        stage for stage in plan.split("Exchange ") if "archive_readings" in stage
    )
    assert (
        plan.count("Exchange") == 2
        and "partial_count" in archive_stage
        and "Join" not in archive_stage
    )


def test_stale_feed_report_hashes_values_and_shuffles_by_day_before_zone(
    spark, sample_dir
):
    zone_stage, day_stage, timestamp_stage = get_plan(
        readings.frozen_feed_runs(spark, sample_dir)
    ).split("Exchange ")[1:]
    assert (
        re.match(r"hashpartitioning\(zone#\d+, \d+\)", zone_stage)
        and "Filter" in zone_stage
    )
    assert "date_from_unix_date" in day_stage and "md5" in timestamp_stage


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, hot_rows
):
    with default_settings(spark, LARGE_DATA_CONF):
        joined_df = join_lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(F.col("id") * F.col("count")))
        )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, hot_rows):
    lookup_df = hot_rows.groupBy("key").count()
    with default_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_salted(
            hot_rows, lookup_df, ["key"], weight="count", spread_by=["id"]
        )
        assert (
            joined_df.filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        assert to_sorted_rows(joined_df.groupBy("key").count()) == to_sorted_rows(
            lookup_df
        )
