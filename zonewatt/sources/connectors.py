"""Spark connector wrappers for the Cassandra keyed table and the BigQuery warehouse table.

The connector JARs must be on the cluster's classpath.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt.operators.conform import conform_to_schema
from zonewatt.operators.skew import last_row_per_key
from zonewatt.schemas import (
    LIVE_SCHEMA,
    READING_COLUMNS,
    RECORD_ORDER,
    WAREHOUSE_SCHEMA,
)
from zonewatt.workspace import observe_row_count


@dataclass(frozen=True)
class CassandraTable:
    """Cassandra table of live readings. Every write is an upsert on `id`."""

    spark: SparkSession
    hosts: str
    keyspace: str
    table: str
    replication_factor: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "org.apache.spark.sql.cassandra"
    schema: ClassVar[StructType] = LIVE_SCHEMA

    def create(self) -> None:
        """Create the keyspace and table if they do not exist, preserving any existing rows."""
        catalog = "cassandra_" + re.sub(r"\W", "_", self.hosts)
        config_key = f"spark.sql.catalog.{catalog}"
        self.spark.conf.set(
            config_key, "com.datastax.spark.connector.datasource.CassandraCatalog"
        )
        for option, value in self._connection().items():
            self.spark.conf.set(f"{config_key}.{option}", value)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {catalog}.`{self.keyspace}` "
            f"WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog}.`{self.keyspace}`.`{self.table}` ({LIVE_SCHEMA.toDDL()}) "
            "USING cassandra PARTITIONED BY (id)"
        )

    def read(self) -> DataFrame:
        """Scan the full table by token range, casting `id` to string."""
        return conform_to_schema(
            self.spark.read.format(self.connector).load(**self._target()), LIVE_SCHEMA
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`. Topic rows use their publish time as writetime, so late batches cannot overwrite newer data."""
        options = self._target()
        if "msg_time" in df.columns:
            write_time = F.unix_micros("msg_time").alias("write_time")
            df = last_row_per_key(df, ["id"], RECORD_ORDER).select(
                *READING_COLUMNS, write_time
            )
            options["writetime"] = "write_time"
        else:
            df = conform_to_schema(df, LIVE_SCHEMA)
        df.write.format(self.connector).mode("append").save(**options)

    def _connection(self) -> dict[str, str]:
        return {"spark.cassandra.connection.host": self.hosts, **self.options}

    def _target(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self._connection()}


@dataclass(frozen=True)
class BigQueryTable:
    """BigQuery warehouse table, identified as `project.dataset.table`."""

    spark: SparkSession
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "bigquery"

    def create(self) -> None:
        """Create the table if it does not exist by appending an empty DataFrame with the warehouse schema."""
        self.save(self.spark.createDataFrame([], WAREHOUSE_SCHEMA), "append")

    def read(self) -> DataFrame:
        """Read the full table, conformed to the warehouse schema."""
        return conform_to_schema(self.load(), WAREHOUSE_SCHEMA)

    def overwrite(self, df: DataFrame) -> int:
        """Truncate the table, load `df` and return the row count observed during the write."""
        observed_df, observation = observe_row_count(
            conform_to_schema(df, WAREHOUSE_SCHEMA)
        )
        self.save(observed_df, "overwrite")
        return observation.get["rows"]

    def load(self) -> DataFrame:
        """Read the table without enforcing a schema."""
        return self.spark.read.format(self.connector).load(
            table=self.table, **self.options
        )

    def save(self, df: DataFrame, mode: str) -> None:
        """Write `df` as is, creating the table if needed."""
        options = {
            "writeMethod": "direct",
            "createDisposition": "CREATE_IF_NEEDED",
            **self.options,
        }
        df.write.format(self.connector).mode(mode).save(table=self.table, **options)
