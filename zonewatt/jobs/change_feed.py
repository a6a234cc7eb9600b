"""Change data feed for upserts to the keyed table, so downstream tables can apply corrections."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from zonewatt.operators.conform import conform_to_schema
from zonewatt.operators.series import (
    record_order_blocks,
    to_single_row_runs,
    value_runs,
)
from zonewatt.schemas import POSITION_SCHEMA, RECORD_ORDER, extend_schema
from zonewatt.sources import files
from zonewatt.sources.files import ParquetFolder
from zonewatt.sources.keyed import KeyedTable, TableVersion
from zonewatt.workspace import ScratchTables, scratch_space

# A key with more rows than this in one upsert is a hot key: collapsing its replayed rows is worth the extra passes.
HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class ChangeFeedTable:
    """Wrapper for a record-ordered keyed `table` that writes the changes from each upsert to `location`.

    Each change holds the source record's position, the full row and a `change_type`: `insert`, or an
    `update_before` / `update_after` pair. `feed_position` increases across upserts. Direct writes to the underlying
    table are not captured.
    """

    table: KeyedTable
    location: str

    @property
    def schema(self) -> StructType:
        """The schema of the underlying table."""
        return self.table.schema

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.table.create()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.table.read()

    def changes(self, after: int = -1) -> DataFrame:
        """Return the changes with a `feed_position` greater than `after`, or all changes by default.

        Changes from an uncommitted upsert are excluded because a retry overwrites them.
        """
        change_schema = StructType(
            [*extend_schema(POSITION_SCHEMA, change_type=StringType()), *self.schema]
        )
        feed_df = ParquetFolder(
            self.table.spark,
            self.location,
            extend_schema(change_schema, feed_position=LongType()),
        ).read()
        return feed_df.filter(
            F.col("feed_position").between(
                after + 1, _feed_position(self.table.version()) - 1
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` in record order. Rows that equal the stored row or are not newer than it produce no change."""
        key = list(self.table.key)
        row = F.struct(*self.schema.names)
        position = F.struct(*RECORD_ORDER)
        partition_path = (
            f"{self.location}/feed_position={_feed_position(self.table.version())}"
        )
        with scratch_space(self.table.spark, "feed") as scratch:
            df = scratch.save(
                conform_to_schema(df, StructType([*self.schema, *POSITION_SCHEMA]))
            )
            stored = self.table.read(with_position=True).join(
                df.select(key).distinct(), key, "left_semi"
            )
            stored = scratch.save(
                stored.select(*key, row.alias("stored"), position.alias("stored_at"))
            )
            transitions_df, n_transitions = scratch.save_counted(
                _find_transitions(
                    _collapse_runs(df, stored, key, row, scratch), stored, key
                )
            )
            if n_transitions:
                files.write_parquet_folder(
                    _to_change_rows(transitions_df), partition_path
                )
                self.table.upsert(
                    transitions_df.filter("is_final").select("value.*", "last.*")
                )


def _collapse_runs(
    df: DataFrame,
    stored: DataFrame,
    key: list[str],
    row: Column,
    scratch: ScratchTables,
) -> DataFrame:
    """Group `df` into runs of consecutive equal `row` values. No run spans the position of its key's `stored` row.

    Replayed rows of hot keys are collapsed to avoid skewing a single task. All other rows become single-row runs and
    are not shuffled here. A hash collision with a hot key is harmless: the colliding key is collapsed too.
    """
    df = df.withColumn("key_hash", F.xxhash64(*key))
    hot_keys_df = scratch.save(
        df.groupBy("key_hash").count().filter(F.col("count") > HOT_KEY_ROWS)
    )
    newer_hot_df = (
        df.join(hot_keys_df, "key_hash", "left_semi")
        .join(stored.drop("stored"), key, "left")
        .filter(_is_newer(F.struct(*RECORD_ORDER)))
    )
    collapsed_df = value_runs(
        newer_hot_df, key, RECORD_ORDER, row, record_order_blocks(), scratch
    )
    single_row_runs_df = to_single_row_runs(
        df.join(hot_keys_df, "key_hash", "left_anti"), key, RECORD_ORDER, row
    )
    return collapsed_df.union(single_row_runs_df.select(collapsed_df.columns)).drop(
        "n_rows"
    )


def _find_transitions(
    runs_df: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Return the runs newer than each key's `stored` row that either change the value or are the key's final run.

    The stored row is unioned with the runs so that a single shuffle yields both the changes and the rows to upsert.
    """
    baseline_df = stored.select(
        *key,
        F.col("stored").alias("value"),
        F.col("stored_at").alias("first"),
        "stored_at",
    )
    ordered_window = Window.partitionBy(*key).orderBy("first", "stored_at")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "before": F.lag("value").over(ordered_window),
        "is_final": F.isnull(F.lead("first").over(ordered_window)),
        "stored_at": F.max("stored_at").over(unbounded_window),
    }
    return (
        runs_df.unionByName(baseline_df, allowMissingColumns=True)
        .withColumns(window_columns)
        .filter(
            _is_newer(F.col("first"))
            & (F.col("is_final") | ~F.equal_null("before", "value"))
        )
        .select("before", "value", "first", "last", "is_final")
    )


def _to_change_rows(transitions_df: DataFrame) -> DataFrame:
    """Expand transitions into change rows: one per insert, two per update and none for an unchanged value."""
    after_change_type = F.when(F.isnull("before"), "insert").otherwise("update_after")
    return (
        transitions_df.filter(~F.equal_null("before", "value"))
        .select(
            "first.*",
            F.stack(
                F.lit(2), F.lit("update_before"), "before", after_change_type, "value"
            ).alias("type", "row"),
        )
        .filter(F.isnotnull("row"))
        .select(*RECORD_ORDER, F.col("type").alias("change_type"), "row.*")
    )


def _is_newer(position: Column) -> Column:
    return F.isnull("stored_at") | (position > F.col("stored_at"))


def _feed_position(version: TableVersion) -> int:
    return version.generation << 32 | version.write_no
