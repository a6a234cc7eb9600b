"""Tests for the shuffle count and output files of the add-fuel migration."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_message, make_reading, record, write_dataset
from tests.compare import to_sorted_rows
from tests.test_plans import LARGE_DATA_CONF, capture_intermediate_plans
from zonewatt.jobs.migration import add_fuel
from zonewatt.jobs.warehouse import export_to_warehouse
from zonewatt.plans.dataset import Sandbox
from zonewatt.session import default_settings


def test_backfill_shuffles_each_input_once_and_writes_both_tables_with_zstd(
    spark, tmp_path
):
    records = [record(1, make_message(1, powerProductionBreakdown={"storage": 7}))]
    env = Sandbox(
        spark,
        write_dataset(tmp_path, live_readings=[make_reading(2)], topic_records=records),
    )
    live_table = env.copy_live_table()
    warehouse = env.copy_warehouse()
    live_table.upsert(env.data.messages())
    with default_settings(spark, LARGE_DATA_CONF):
        (plan,) = capture_intermediate_plans(
            lambda: add_fuel("storage", env.data.topic(), live_table, warehouse)
        )
    export_to_warehouse(live_table.read(), warehouse)
    assert to_sorted_rows(warehouse.read(), "prod_storage") == [(None,), (7,)]
    assert plan.count("Exchange") == 3
    file_metadata = [
        pq.read_metadata(path) for path in Path(env.folder).rglob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
