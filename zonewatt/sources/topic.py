"""Message topics backed by a Kafka broker or a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.operators.conform import conform_to_schema
from zonewatt.schemas import RECORD_SCHEMA
from zonewatt.sources import files

StartingOffsets = Literal["earliest", "latest"]
MAX_BATCH_RECORDS = 50_000_000

# Maps each record column to its name in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "msg_time": "timestamp",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_headers": "headers",
}
_FILE_PATH_COLUMN = "_metadata.file_path"
_PAYLOAD_COLUMNS = ("msg_key", "msg_value", "msg_headers")


class Topic(Protocol):
    """An append-only log of records with the columns of `RECORD_SCHEMA`. Streams skip expired records."""

    spark: SparkSession

    def read(self, *, skip_expired: bool = False) -> DataFrame:
        """Read all retained records. Fail on data loss during the read unless `skip_expired` is set."""

    def stream(self, starting_offsets: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream records as they arrive. `starting_offsets` applies only if `checkpoint` has no offsets yet."""

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Append `records` in the format produced by `to_records`. `batch_name` is stable across retries."""


def to_records(messages: DataFrame, key: str = "zone", **headers: Column) -> DataFrame:
    """Convert the `key` and `message` columns to a record key and value, encoding `headers` as text."""
    header_structs = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    ]
    return messages.select(
        F.col(key).cast("binary").alias("msg_key"),
        F.col("message").cast("binary").alias("msg_value"),
        F.array(*header_structs)
        .cast(RECORD_SCHEMA["msg_headers"].dataType)
        .alias("msg_headers"),
    )


def get_record_header(name: str) -> Column:
    """Return the record header `name` as a string, or null if it is missing."""
    return F.get(F.filter("msg_headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector.

    `options` are passed to the connector: `minPartitions` splits a hot partition across tasks, and
    `maxOffsetsPerTrigger` overrides `MAX_BATCH_RECORDS`. Delivery is at-least-once; a resent message keeps its id,
    so the keyed table deduplicates it.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, *, skip_expired: bool = False) -> DataFrame:
        """Read all records from the earliest retained offset."""
        reader = self.spark.read.format(self.connector)
        return _from_kafka(reader.load(**self._subscription("earliest", skip_expired)))

    def stream(self, starting_offsets: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream records as they arrive. The connector prefers checkpointed offsets over `starting_offsets`."""
        reader = self.spark.readStream.format(self.connector)
        options = {"maxOffsetsPerTrigger": MAX_BATCH_RECORDS} | self._subscription(
            starting_offsets, skip_expired=True
        )
        return _from_kafka(reader.load(**options))

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Send `records` to the broker, which assigns their offsets."""
        payload = records.select(
            *(
                F.col(column).alias(_KAFKA_COLUMNS[column])
                for column in _PAYLOAD_COLUMNS
            )
        )
        payload.write.format(self.connector).mode("append").save(
            topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(
        self, starting_offsets: StartingOffsets, skip_expired: bool
    ) -> dict[str, str | bool]:
        return {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": not skip_expired,
            "includeHeaders": True,
            **self._connection(),
        }


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet at `path`, with one subfolder per batch. Concurrent publishers are not supported.

    `history` is a read-only path to older records, such as a broker dump. Offsets increase across batches
    but are not contiguous. `options` are passed to Spark's file source.
    """

    spark: SparkSession
    path: str
    history: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 12

    def create(self) -> None:
        """Create the topic folder if it does not exist."""
        files.ensure_folder(self.spark, self.path)

    def read(self, *, skip_expired: bool = False) -> DataFrame:
        """Read all records from the earliest retained offset."""
        return self._read(*self._paths(), skip_expired=skip_expired)

    def stream(self, starting_offsets: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream records as they arrive. `starting_offsets` applies only if `checkpoint` has no offsets yet."""
        # The file path filter is pushed down to the scan, so backlog files are skipped without being read.
        is_new = ~F.col(_FILE_PATH_COLUMN).isin(
            self._backlog(starting_offsets, checkpoint)
        )
        options = self._options(skip_expired=True)
        streams = (
            files.stream_parquet(self.spark, path, RECORD_SCHEMA, **options).filter(
                is_new
            )
            for path in self._paths()
        )
        return reduce(DataFrame.unionByName, streams)

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Append `records` exactly once, skipping the batch if it was already published."""
        batch_paths = [
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        ]
        attempt_paths = [
            path for path in batch_paths if path.endswith(f"-{batch_name}")
        ]
        if any(files.is_write_complete(self.spark, path) for path in attempt_paths):
            return
        first_offset = self._next_offset(
            [path for path in batch_paths if path not in attempt_paths]
        )
        records_with_offsets = records.withColumns(
            {
                "msg_time": F.current_timestamp(),
                "msg_partition": F.pmod(F.hash("msg_key"), self.partitions),
                "msg_offset": F.monotonically_increasing_id() + first_offset,
            }
        )
        target_path = (
            attempt_paths[0]
            if attempt_paths
            else f"{self.path}/batch={first_offset:020d}-{batch_name}"
        )
        files.write_parquet_folder(
            conform_to_schema(records_with_offsets, RECORD_SCHEMA), target_path
        )

    def _paths(self) -> list[str]:
        return [self.history, self.path] if self.history else [self.path]

    def _options(self, skip_expired: bool) -> dict[str, str | bool]:
        return {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": skip_expired,
            **self.options,
        }

    def _read(self, *paths: str, skip_expired: bool = True) -> DataFrame:
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .options(**self._options(skip_expired))
            .parquet(*paths)
        )

    def _next_offset(self, batch_paths: list[str]) -> int:
        """Return the maximum offset of the latest non-empty batch plus one, or 0 if there are no records."""
        for path in reversed(self._paths()[:-1] + batch_paths):
            max_offset = self._read(path).agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _backlog(self, starting_offsets: StartingOffsets, checkpoint: str) -> list[str]:
        """Return the files the stream should skip. The first start from `latest` saves their paths in the checkpoint.

        Files that arrive later are read regardless of their timestamps and offsets.
        """
        manifest_path = f"{checkpoint}/backlog_files"
        if not files.is_write_complete(self.spark, manifest_path):
            if starting_offsets == "earliest" or files.list_names(
                self.spark, f"{checkpoint}/offsets"
            ):
                return []
            files.write_parquet_folder(
                self.read(skip_expired=True).select(_FILE_PATH_COLUMN).distinct(),
                manifest_path,
            )
        return [path for (path,) in self.spark.read.parquet(manifest_path).collect()]


def _from_kafka(df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {kafka_col: record_col for record_col, kafka_col in _KAFKA_COLUMNS.items()}
    )
    return conform_to_schema(renamed_df, RECORD_SCHEMA)
