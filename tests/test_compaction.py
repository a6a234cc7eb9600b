"""Tests for compacting a keyed table's changes into its base snapshot."""

from unittest.mock import patch

import pytest

from tests.compare import to_sorted_rows
from tests.test_plans import LARGE_DATA_CONF, get_executed_plan
from zonewatt.session import default_settings
from zonewatt.sources.keyed import KeyedTable


@pytest.fixture
def published(spark):
    position_exprs = (
        "timestamp_seconds(msg_offset) AS msg_time",
        "0L AS msg_partition",
    )
    return lambda *rows: spark.createDataFrame(
        rows, "name string, mw int, msg_offset long"
    ).selectExpr("*", *position_exprs)


def test_compaction_scans_and_shuffles_each_stored_row_once(spark, tmp_path, published):
    base_df = published(("a", 1, 5), ("b", 2, 5), ("c", 3, 5))
    table = KeyedTable(
        spark,
        str(tmp_path / "pairs"),
        base_df.schema[:2],
        ["name"],
        in_record_order=True,
    )
    table.create()
    table.overwrite(base_df)
    table.upsert(published(("a", 4, 4), ("b", 5, 6)))
    plans, original_overwrite = [], table.overwrite

    def spy_overwrite(df):
        plans.append(get_executed_plan(df))
        return original_overwrite(df)

    with default_settings(spark, LARGE_DATA_CONF), patch.object(
        table, "overwrite", spy_overwrite
    ):
        table.compact()
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 5), ("c", 3)]
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (2, 2)
    ]


@pytest.mark.parametrize("from_dump", [False, True])
def test_compaction_preserves_current_rows_for_duplicate_and_null_keys(
    spark, tmp_path, published, from_dump
):
    names = [
        None,
        None,
        "twice",
        "twice",
        "changed",
        "changed",
        "deleted",
        "ahead",
        "tied",
    ]
    base_df = published(*((name, mw, 5) for mw, name in enumerate(names)))
    base_df.write.parquet(dump_path := str(tmp_path / "dump"))
    options = {"in_record_order": True, "history": dump_path if from_dump else None}
    table = KeyedTable(
        spark, str(tmp_path / "pairs"), base_df.schema[:2], ["name"], **options
    )
    table.create()
    if not from_dump:
        table.overwrite(base_df)
    changes = [
        (None, 10, 3),
        (None, 11, 4),
        ("changed", 12, 6),
        ("deleted", -1, 6),
        ("ahead", 13, 4),
        ("tied", 14, 5),
    ]
    table.apply_changes(
        changes_df := published(*changes), delete_if=changes_df["mw"] < 0
    )
    rows_before = to_sorted_rows(
        table.read(with_position=True), "mw", "name", "msg_offset"
    )
    assert [row[0] for row in rows_before] == sorted(
        [0, 1, 2, 3, 11, 12, 14, 13 if from_dump else 7]
    )
    assert table.compact() == 8
    assert (
        to_sorted_rows(table.read(with_position=True), "mw", "name", "msg_offset")
        == rows_before
    )
