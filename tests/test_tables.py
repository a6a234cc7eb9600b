"""Tests for keyed and unkeyed Parquet tables in the catalog."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import timestamp_at, make_df, make_reading, make_uuid
from tests.compare import to_sorted_rows
from zonewatt.schemas import LIVE_SCHEMA, POSITION_SCHEMA, READING_COLUMNS
from zonewatt.sources import keyed as keyed_module
from zonewatt.sources.keyed import KeyedTable, live_table
from zonewatt.sources.tables import ParquetTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "name string, mw int"
    ).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path / "pairs"), pairs().schema, ["name"])
    table.create()
    table.overwrite(pairs(("a", 1), ("b", 2)))
    return table


def test_overwrite_replaces_all_rows_and_resolves_columns_by_name(
    spark, tmp_path, pairs
):
    table = ParquetTable(spark, str(tmp_path / "pairs"), pairs().schema)
    table.create()
    assert table.overwrite(pairs(("a", 1), ("b", 2))) == 2
    assert (
        table.overwrite(
            pairs(("c", None)).select("mw", F.lit(0).alias("extra"), "name")
        )
        == 1
    )
    table.create()
    assert to_sorted_rows(table.read()) == [("c", None)]
    with pytest.raises(AnalysisException):
        table.overwrite(pairs(("d", 4)).drop("mw"))


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        live_table(spark, str(tmp_path / "misspelt")).read()


def test_create_rejects_catalog_name_collision(spark, tmp_path, pairs):
    ParquetTable(
        spark, str(tmp_path / "one/shared_name/pairs"), pairs().schema
    ).create()
    with pytest.raises(ValueError, match="already uses the name"):
        ParquetTable(
            spark, str(tmp_path / "two/shared_name/pairs"), pairs().schema
        ).create()


def test_keyed_table_rejects_plain_parquet_directory(spark, tmp_path, pairs):
    pairs(("a", 1)).write.parquet(str(tmp_path / "pairs"))
    with pytest.raises(ValueError, match="another kind of table"):
        KeyedTable(spark, str(tmp_path / "pairs"), pairs().schema, ["name"]).create()


def test_read_reflects_latest_change_per_key(spark, keyed, pairs):
    initial_df = keyed.read()
    keyed.upsert(pairs(("b", 3), ("c", 4)))
    keyed.apply_changes(
        pairs(("a", 0), ("c", 0), ("b", None)), delete_if=F.col("mw").eqNullSafe(0)
    )
    keyed.upsert(pairs(("c", 5)))
    assert (
        to_sorted_rows(keyed.read())
        == to_sorted_rows(spark.table(keyed.name))
        == [("b", None), ("c", 5)]
    )
    assert to_sorted_rows(initial_df) == [("a", 1), ("b", 2)]


def test_compaction_preserves_rows_and_empty_overwrite_truncates_table(
    spark, keyed, pairs
):
    keyed.upsert(pairs(("b", 3)))
    assert keyed.compact() == 2
    keyed.upsert(pairs(("a", 4)))
    assert to_sorted_rows(spark.table(keyed.name)) == [("a", 4), ("b", 3)]
    assert keyed.overwrite(pairs()) == 0
    assert to_sorted_rows(keyed.read()) == []


def test_compaction_deletes_own_writes_and_reports_other_runs_as_superseded(
    spark, tmp_path, keyed, pairs
):
    reopened = KeyedTable.open(spark, str(tmp_path / "pairs"))
    reopened.upsert(pairs(("b", 3)))
    reopened.compact()
    reopened.compact()
    assert to_sorted_rows(reopened.read()) == [("a", 1), ("b", 3)]
    remaining = sorted(
        str(path.relative_to(tmp_path / "pairs"))
        for path in (tmp_path / "pairs").glob("*/write_no=*")
    )
    assert remaining == ["generation=1/write_no=0", "generation=3/write_no=0"]
    assert [Path(folder).name for folder in reopened.superseded()] == ["generation=1"]


def test_auto_compacts_after_write_threshold(monkeypatch, tmp_path, keyed, pairs):
    monkeypatch.setattr(keyed_module, "COMPACT_AFTER_WRITES", 2)
    for mw in range(7):
        keyed.upsert(pairs(("b", mw)))
    assert keyed.version() == (4, 1) and to_sorted_rows(keyed.read()) == [
        ("a", 1),
        ("b", 6),
    ]
    assert [Path(folder).name for folder in keyed.superseded()] == ["generation=3"]


def test_failed_overwrite_leaves_keyed_table_unchanged(spark, tmp_path, keyed, pairs):
    with pytest.raises(Exception, match="made-up failure"):
        keyed.overwrite(
            pairs(("z", 9)).withColumn("mw", F.raise_error("made-up failure"))
        )
    spark.sql(f"DROP TABLE {keyed.name}_log")
    reopened = KeyedTable(spark, str(tmp_path / "pairs"), keyed.schema, keyed.key)
    assert to_sorted_rows(reopened.read()) == [("a", 1), ("b", 2)]


def test_uncommitted_writes_are_ignored_then_overwritten(tmp_path, keyed, pairs):
    for uncommitted_dir in (
        tmp_path / "pairs/generation=1/write_no=1",
        tmp_path / "pairs/generation=2/write_no=0",
    ):
        pairs(("half written", 0)).write.parquet(str(uncommitted_dir))
        (uncommitted_dir / "_SUCCESS").unlink()
    assert to_sorted_rows(keyed.read()) == [("a", 1), ("b", 2)]
    keyed.upsert(pairs(("a", 3)))
    keyed.compact()
    assert to_sorted_rows(keyed.read()) == [("a", 3), ("b", 2)]


def test_table_extends_history_dump_without_modifying_it(spark, tmp_path, pairs):
    pairs(("a", 1), ("b", 2)).write.parquet(str(tmp_path / "dump"))
    original_files = sorted((tmp_path / "dump").iterdir())
    table = KeyedTable(
        spark,
        str(tmp_path / "pairs"),
        pairs().schema,
        ["name"],
        history=str(tmp_path / "dump"),
    )
    table.create()
    table.upsert(pairs(("b", 3)))
    table.compact()
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert sorted((tmp_path / "dump").iterdir()) == original_files


def test_create_registers_existing_data_in_new_catalog(spark, tmp_path, keyed, pairs):
    keyed.upsert(pairs(("b", 3)))
    spark.sql(f"DROP VIEW {keyed.name}")
    spark.sql(f"DROP TABLE {keyed.name}_log")
    KeyedTable(spark, str(tmp_path / "pairs"), keyed.schema, keyed.key).create()
    assert to_sorted_rows(spark.table(keyed.name)) == [("a", 1), ("b", 3)]


def test_live_upserts_follow_record_order_and_repairs_override_older_records(
    spark, tmp_path
):
    def make_published_df(hour, zone):
        row = make_reading(
            1, zone, msg_time=timestamp_at(hour), msg_partition=0, msg_offset=0
        )
        return make_df(spark, [row], StructType([*LIVE_SCHEMA, *POSITION_SCHEMA]))

    table = live_table(spark, str(tmp_path / "live"))
    table.create()
    assert tuple(spark.table(table.name).columns) == READING_COLUMNS
    table.upsert(make_published_df(2, "later"))
    table.upsert(make_published_df(1, "earlier"))
    assert to_sorted_rows(table.read(), "id", "zone") == [(make_uuid(1), "later")]
    table.compact()
    table.upsert(make_published_df(1, "earlier"))
    assert (
        to_sorted_rows(table.read(), "zone")
        == to_sorted_rows(spark.table(table.name), "zone")
        == [("later",)]
    )
    table.upsert(make_df(spark, [make_reading(1, "repaired")], LIVE_SCHEMA))
    table.upsert(make_published_df(2, "later"))
    assert to_sorted_rows(table.read(), "zone") == [("repaired",)]
