"""Table interfaces used by the jobs, and a Parquet implementation backed by the Spark catalog."""

import json
import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewatt.operators.conform import conform_to_schema
from zonewatt.sources import files
from zonewatt.workspace import observe_row_count


class Table(Protocol):
    """A table loaded by full refresh, such as the warehouse table."""

    def create(self) -> None:
        """Create the table from its declared schema if it does not exist, preserving existing rows."""

    def read(self) -> DataFrame:
        """Read the full table."""

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, matching columns by name, and return the row count."""


class UpsertTable(Protocol):
    """A table with one current row per key, such as the live readings table."""

    schema: StructType

    def create(self) -> None:
        """Create the namespace and table if they do not exist, preserving existing rows."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing existing rows with the same key. Columns are matched by name."""


def get_table_name(spark: SparkSession, location: str) -> str:
    """Return the catalog name of the table stored at `.../<namespace>/<table>`."""
    return ".".join(
        _to_identifier(part)
        for part in files.qualify_path(spark, location).split("/")[-2:]
    )


def create_namespace(spark: SparkSession, location: str) -> None:
    """Create the namespace for the table at `location` if it does not exist.

    Dropping a namespace deletes its folder, so it uses a dedicated folder alongside the tables.
    """
    parent = files.qualify_path(spark, location).rpartition("/")[0]
    namespace = get_table_name(spark, location).partition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :folder",
        {"folder": f"{parent}/_namespace"},
    )


def add_missing_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    """Add any missing `columns` to the catalog table `name`."""
    if missing := [
        field for field in columns if field.name not in spark.table(name).columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing).toDDL()})")


class ParquetTable:
    """A Parquet table in the Spark catalog, named after the last two segments of its path.

    Columns `added` to the declared schema are saved in a sidecar file, because an overwrite clears the table folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        name: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        added_columns_json = files.read_text(spark, f"{self.location}_columns.json")
        self.added = (
            StructType.fromJson(json.loads(added_columns_json))
            if added_columns_json
            else StructType()
        )
        self.schema = StructType([*schema.toNullable(), *self.added])
        self.partition_by = partition_by
        self.name = name or get_table_name(spark, location)
        self._attached = False

    def create(self) -> None:
        """Create the namespace and table if they do not exist. Existing files in the folder become table data."""
        if self.check_name():
            add_missing_columns(self.spark, self.name, self.added)
        else:
            self._check_layout()
            self._register()
        self._attached = True

    def check_name(self) -> bool:
        """Return whether this table is registered in the catalog. Raise if its name refers to other data."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location_row = details.filter("col_name = 'Location'").first()
        if (
            location_row is None
            or files.qualify_path(self.spark, location_row["data_type"])
            != self.location
        ):
            raise ValueError(
                f"The catalog already uses the name {self.name} for other data"
            )
        return True

    def add_columns(self, columns: StructType) -> None:
        """Add any missing `columns` without rewriting the table. They are null in existing rows."""
        self.attach()
        if missing := [
            field for field in columns if field.name not in self.schema.names
        ]:
            self.added, self.schema = StructType([*self.added, *missing]), StructType(
                [*self.schema, *missing]
            )
            files.write_text(
                self.spark, f"{self.location}_columns.json", self.added.json()
            )
            add_missing_columns(self.spark, self.name, self.added)

    def attach(self) -> None:
        """Register an existing table in this session's catalog. A missing table raises instead of reading as empty."""
        if not self._attached:
            if not files.exists(self.spark, self.location):
                raise FileNotFoundError(f"There is no table at {self.location}")
            self.create()

    def read(self) -> DataFrame:
        """Read the full table."""
        self.attach()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the row count observed during the write."""
        observed_df, observation = observe_row_count(
            conform_to_schema(df, self.spark.table(self.name).schema)
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        return observation.get["rows"]

    def _register(self) -> None:
        if not self.spark.catalog.databaseExists(self.name.partition(".")[0]):
            create_namespace(self.spark, self.location)
        files.ensure_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING parquet OPTIONS (compression '{files.COMPRESSION}') {partition_clause} LOCATION :location",
            {"location": self.location},
        )

    def _check_layout(self) -> None:
        names = files.list_names(self.spark, self.location)
        partition_cols = {
            name.partition("=")[0] if "=" in name else None for name in names
        }
        if partition_cols - {self.partition_by[0] if self.partition_by else None}:
            raise ValueError(f"{self.location} holds another kind of table")


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Create or overwrite the Parquet table at `location` with `df`, and return the saved table."""
    table = ParquetTable(df.sparkSession, location, df.schema)
    table.create()
    table.overwrite(df)
    return table.read()


def _to_identifier(folder_name: str) -> str:
    name = re.sub(r"\W", "_", folder_name, flags=re.ASCII).lower()
    return name if name[0].isalpha() else f"t_{name}"
