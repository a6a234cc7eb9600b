"""Storage backends for subtables that users derive from the warehouse table."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from zonewatt.sources import files
from zonewatt.sources.connectors import BigQueryTable
from zonewatt.sources.tables import ParquetTable, get_table_name


class Subtables(Protocol):
    """Named tables stored alongside the warehouse table `main_name`."""

    main_name: str

    def names(self) -> Sequence[str]:
        """Return the names of the available subtables."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of a subtable."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a subtable's schema and data with `df`."""


@dataclass(frozen=True)
class FolderSubtables:
    """Parquet tables in the namespace of the warehouse at `location`, stored under `<location>_subtables`."""

    spark: SparkSession
    location: str

    @property
    def main_name(self) -> str:
        """The warehouse table's name within its namespace."""
        return get_table_name(self.spark, self.location).partition(".")[2]

    def names(self) -> list[str]:
        """Return the names of the fully written subtables."""
        folder_names = files.list_names(self.spark, self._folder(""))
        return [
            name
            for name in folder_names
            if files.is_write_complete(self.spark, self._folder(name))
        ]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a subtable."""
        return self.spark.read.parquet(self._folder(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a subtable's schema and data with `df`. Raise if the name conflicts with another catalog entry."""
        namespace = get_table_name(self.spark, self.location).partition(".")[0]
        table = ParquetTable(
            self.spark, self._folder(name), df.schema, name=f"{namespace}.{name}"
        )
        table.check_name()
        files.write_parquet_folder(df, table.location)
        self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
        table.create()

    def _folder(self, name: str) -> str:
        return f"{files.qualify_path(self.spark, self.location)}_subtables/{name}"


@dataclass(frozen=True)
class BigQuerySubtables:
    """Tables in the same dataset as `warehouse`. The connector cannot list them, so they are configured in `known`."""

    warehouse: BigQueryTable
    known: Sequence[str] = ()

    @property
    def main_name(self) -> str:
        """The warehouse table's name within its dataset."""
        return re.sub(r"\W", "_", self.warehouse.table.rpartition(".")[2].lower())

    def names(self) -> Sequence[str]:
        """Return the names of the configured subtables."""
        return self.known

    def read(self, name: str) -> DataFrame:
        """Read all rows of a subtable."""
        return self._table(name).load()

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a subtable with `df`."""
        self._table(name).save(df, "overwrite")

    def _table(self, name: str) -> BigQueryTable:
        return replace(
            self.warehouse, table=f"{self.warehouse.table.rpartition('.')[0]}.{name}"
        )
