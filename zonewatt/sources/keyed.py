"""Upserts on plain Parquet, for deployments without a key-value store."""

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from zonewatt.operators.conform import conform_to_schema
from zonewatt.schemas import LIVE_SCHEMA, POSITION_SCHEMA, extend_schema
from zonewatt.sources import files
from zonewatt.sources.tables import ParquetTable, add_missing_columns, get_table_name
from zonewatt.workspace import observe_row_count

# Every COMPACT_AFTER_WRITES writes, compact if the change log is at least COMPACT_AFTER_SHARE of the base snapshot's
# size. This keeps compaction cost proportional to the data written. At MAX_WRITES, compact regardless of size.
COMPACT_AFTER_WRITES = 32
COMPACT_AFTER_SHARE = 0.1
MAX_WRITES = 1024

_CHANGE_LOG_SQL = "(SELECT * FROM {log} WHERE generation = {generation} AND write_no BETWEEN {first} AND {last})"
# Only base rows with a matching change are ranked. While the change log is small, Spark broadcasts its keys.
_BASE_ROWS_SQL = "SELECT {columns} FROM {loaded} {how} JOIN (SELECT DISTINCT {key} FROM {changes}) USING ({key})"
_DEDUPLICATE_SQL = """
SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS place FROM ({rivals}))
WHERE place = 1 AND NOT deleted
"""
# Merge the latest change per key with the base rows. Both sides of the union are partitioned by the key, so no row
# is shuffled twice. Base rows without a matching change pass through unchanged.
_MERGE_SQL = """
SELECT {columns} FROM (
    SELECT *, row_number() OVER rivals AS place, max(write_no) OVER (PARTITION BY {key}) AS last_write
    FROM (
        SELECT {stored}, deleted, write_no
        FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS place FROM {changes}) WHERE place = 1
        UNION ALL
        (SELECT {stored}, false AS deleted, 0L AS write_no FROM {loaded} DISTRIBUTE BY {key})
    )
    WINDOW rivals AS (PARTITION BY {key} ORDER BY write_no = 0 AND ({from_history} OR {lacks_key}), {order})
)
WHERE (place = 1 AND NOT deleted) OR (write_no = 0 AND (last_write = 0 OR {lacks_key}))
"""
_MAX_WRITE_NO = 2**63 - 1


class TableVersion(NamedTuple):
    """A keyed table version: the number of bulk loads, and the number of writes since the latest one."""

    generation: int
    write_no: int


class KeyedTable:
    """A merge-on-read table with one current row per non-null key, stored as a base snapshot plus a change log.

    Each write is one partition of the table `<name>_log` and becomes visible only once complete. Upserts are
    idempotent, and their cost scales with the batch size rather than the table size. The view `<name>` exposes
    the current rows to SQL users. A bulk load or compaction starts a new generation, and earlier generations
    are never read again. Concurrent writers are not supported.

    By default, the last write to a key wins. With `in_record_order`, the change from the latest topic record
    wins instead, regardless of batch order or intervening compactions. Changes without a record position use the
    current time as their publish time, and base rows without one are treated as older than any record.

    `history` is the path to Parquet data used as the initial base snapshot. It is read-only, so a table can be
    bootstrapped from a dump of any size without copying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        *,
        in_record_order: bool = False,
        history: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = get_table_name(spark, location)
        self.key = key
        self._declared = schema
        self._history = history and files.qualify_path(spark, history)
        self._position = POSITION_SCHEMA if in_record_order else StructType()
        stored_schema = StructType([*schema, *self._position])
        log_schema = extend_schema(
            stored_schema,
            deleted=BooleanType(),
            generation=LongType(),
            write_no=LongType(),
        )
        self._log = ParquetTable(
            spark, location, log_schema, TableVersion._fields, f"{self.name}_log"
        )
        self._last_registered: dict[int, int] = {}
        self._own_writes: list[TableVersion] = []

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "KeyedTable":
        """Open the existing table at `location`, reading its schema and key from the saved metadata."""
        metadata_json = files.read_text(spark, f"{location}/_table.json")
        if metadata_json is None:
            raise FileNotFoundError(f"There is no keyed table at {location}")
        metadata = json.loads(metadata_json)
        return cls(
            spark, location, StructType.fromJson(metadata.pop("schema")), **metadata
        )

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any columns added later."""
        return StructType([*self._declared, *self._log.added])

    def create(self) -> None:
        """Create the namespace and table if they do not exist, preserving existing rows."""
        self._log.create()
        if not files.exists(self.spark, f"{self.location}/_table.json"):
            options = {
                "in_record_order": bool(self._position.names),
                "history": self._history,
            }
            metadata = {
                "schema": self._declared.jsonValue(),
                "key": list(self.key),
                **options,
            }
            files.write_text(
                self.spark, f"{self.location}/_table.json", json.dumps(metadata)
            )
        self._publish_view()

    def add_columns(self, columns: StructType) -> None:
        """Add any missing `columns` without rewriting the table. They are null in existing rows."""
        self._log.add_columns(columns)
        self._publish_view()

    def read(
        self, *, with_position: bool = False, in_one_pass: bool = False
    ) -> DataFrame:
        """Return the current row for each key. Later upserts do not affect the result.

        By default, filters are pushed down to the base snapshot, which is not shuffled while the change log is small.
        `in_one_pass` returns the same rows but shuffles each stored row once, which suits rewrites and joins on the key.
        """
        columns = self.schema.names + (self._position.names if with_position else [])
        return self.spark.sql(
            self._current_rows(columns, *self.version(), in_one_pass=in_one_pass)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing existing rows with the same key. Columns are matched by name."""
        self.apply_changes(df, delete_if=F.lit(False))

    def apply_changes(self, df: DataFrame, delete_if: Column) -> None:
        """Delete the keys of rows in `df` that match `delete_if` and upsert the rest, in a single write.

        If this triggers a compaction, the previous generation is retained for active readers until the next one.
        """
        generation, write_no = self.version()
        self._write(
            df.withColumn("deleted", delete_if), TableVersion(generation, write_no + 1)
        )
        if self._compaction_is_due(self.version()):
            self.overwrite(self.read(with_position=True, in_one_pass=True))
            self.remove_own_writes(before=generation)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, whose keys must be unique, and return the row count."""
        observed_df, observation = observe_row_count(df)
        self._write(
            observed_df.withColumn("deleted", F.lit(False)),
            TableVersion(self.generation() + 1, 0),
        )
        self._publish_view()
        return observation.get["rows"]

    def compact(self) -> int:
        """Merge the change log into a new base snapshot, so reads need no shuffle, and return the row count.

        This instance's earlier writes are deleted once the snapshot is complete. Until then the table is unchanged.
        """
        row_count = self.overwrite(self.read(with_position=True, in_one_pass=True))
        self.remove_own_writes(before=self.generation())
        return row_count

    def remove_own_writes(self, before: int) -> None:
        """Delete this instance's writes to generations older than `before`. For other runs' writes, see `superseded`."""
        if stale_versions := [
            version for version in self._own_writes if version.generation < before
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._log.name} DROP IF EXISTS {', '.join(map(_partition_spec, stale_versions))}"
            )
        for version in stale_versions:
            files.delete_folder(self.spark, self._folder(version))
            self._own_writes.remove(version)

    def superseded(self) -> list[str]:
        """Return the non-empty folders of earlier generations. They are never read again and may be deleted."""
        current = self.generation()
        folders = (
            f"{self.location}/generation={number}"
            for number in self._generations()
            if number < current
        )
        return [folder for folder in folders if files.list_names(self.spark, folder)]

    def generation(self) -> int:
        """Return the current generation, which is the number of completed bulk loads."""
        self._log.attach()
        completed = (
            n
            for n in self._generations()
            if files.is_write_complete(self.spark, self._folder(TableVersion(n, 0)))
        )
        return next(completed, 0)

    def version(self) -> TableVersion:
        """Return the latest version committed by any process, registering new partitions in the catalog."""
        generation = self.generation()
        # Writes are sequential, so only the most recent one can be incomplete.
        last_write = max(
            self._numbers_in(f"{self.location}/generation={generation}"), default=0
        )
        if last_write and not files.is_write_complete(
            self.spark, self._folder(TableVersion(generation, last_write))
        ):
            last_write -= 1
        last_registered = self._last_registered.get(generation, -1 if generation else 0)
        if last_write > last_registered:
            specs = (
                _partition_spec(TableVersion(generation, n + 1))
                for n in range(last_registered, last_write)
            )
            self.spark.sql(
                f"ALTER TABLE {self._log.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
            self._last_registered[generation] = last_write
        return TableVersion(generation, last_write)

    def _generations(self) -> list[int]:
        return sorted(self._numbers_in(self.location), reverse=True)

    def _numbers_in(self, folder: str) -> list[int]:
        return [
            int(name.partition("=")[2]) for name in files.list_names(self.spark, folder)
        ]

    def _folder(self, version: TableVersion) -> str:
        return f"{self.location}/generation={version.generation}/write_no={version.write_no}"

    def _stored_schema(self) -> StructType:
        return extend_schema(
            StructType([*self.schema, *self._position]), deleted=BooleanType()
        )

    def _write(self, df: DataFrame, version: TableVersion) -> None:
        if self._position.names and "msg_time" not in df.columns:
            publish_time_sql = "now()" if version.write_no else "NULL"
            df = df.selectExpr(
                "*",
                f"{publish_time_sql} AS msg_time",
                "NULL AS msg_partition",
                "NULL AS msg_offset",
            )
        files.write_parquet_folder(
            conform_to_schema(df, self._stored_schema()), self._folder(version)
        )
        self._own_writes.append(version)

    def _compaction_is_due(self, version: TableVersion) -> bool:
        if version.write_no % COMPACT_AFTER_WRITES:
            return False
        base_bytes = files.get_size_bytes(
            self.spark, self._folder(TableVersion(version.generation, 0))
        )
        change_bytes = (
            files.get_size_bytes(
                self.spark, f"{self.location}/generation={version.generation}"
            )
            - base_bytes
        )
        if version.generation == 0 and self._history:
            base_bytes = files.get_size_bytes(self.spark, self._history)
        return (
            change_bytes >= COMPACT_AFTER_SHARE * base_bytes
            or version.write_no >= MAX_WRITES
        )

    def _publish_view(self) -> None:
        view_sql = self._current_rows(
            self.schema.names, self.version().generation, _MAX_WRITE_NO
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")

    def _current_rows(
        self,
        columns: Sequence[str],
        generation: int,
        last_write: int,
        in_one_pass: bool = False,
    ) -> str:
        format_log_sql = partial(
            _CHANGE_LOG_SQL.format, log=self._log.name, generation=generation
        )
        from_history = generation == 0 and self._history
        base = (
            self._history_table() if from_history else format_log_sql(first=0, last=0)
        )
        output_cols = ", ".join(columns)
        key = ", ".join(self.key)
        changes = format_log_sql(first=1, last=last_write)
        if last_write == 0:
            return f"SELECT {output_cols} FROM {base}"
        stored_cols = ", ".join(self.schema.names + self._position.names)
        order = ", ".join(
            f"{name} DESC" for name in [*self._position.names, "write_no"]
        )
        if in_one_pass and (generation or from_history):
            format_merge_sql = partial(
                _MERGE_SQL.format,
                columns=output_cols,
                stored=stored_cols,
                key=key,
                order=order,
            )
            has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
            return format_merge_sql(
                loaded=base,
                changes=changes,
                from_history=bool(from_history),
                lacks_key=has_null_key,
            )
        format_base_sql = partial(
            _BASE_ROWS_SQL.format, loaded=base, key=key, changes=changes
        )
        candidates = [f"SELECT {stored_cols}, deleted, write_no FROM {changes}"]
        queries = []
        if generation or from_history:
            queries.append(format_base_sql(columns=output_cols, how="ANTI"))
        if generation and self._position.names:
            candidates.append(
                format_base_sql(columns=f"{stored_cols}, deleted, write_no", how="SEMI")
            )
        queries.append(
            _DEDUPLICATE_SQL.format(
                columns=output_cols,
                key=key,
                order=order,
                rivals=" UNION ALL ".join(candidates),
            )
        )
        return " UNION ALL ".join(queries)

    def _history_table(self) -> str:
        name = f"{self.name}_history"
        schema = self._stored_schema()
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet LOCATION :dump"
        self.spark.sql(statement, {"dump": self._history})
        add_missing_columns(self.spark, name, self._log.added)
        return name


def live_table(
    spark: SparkSession, location: str, history: str | None = None
) -> KeyedTable:
    """Return the live readings table, which keeps the latest topic record for each id."""
    return KeyedTable(
        spark, location, LIVE_SCHEMA, ["id"], in_record_order=True, history=history
    )


def _partition_spec(version: TableVersion) -> str:
    return (
        f"PARTITION (generation = {version.generation}, write_no = {version.write_no})"
    )
