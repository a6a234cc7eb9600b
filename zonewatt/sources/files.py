"""Utilities for Hadoop-compatible file systems, and an append-only Parquet sink for streams."""

from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewatt.operators.conform import conform_to_schema

MAX_BATCH_BYTES = 4 * 2**30
# Snappy, Spark's default codec, cannot compress hex ids and produces about 50% larger files for readings.
COMPRESSION = "zstd"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def write_parquet_folder(df: DataFrame, folder: str) -> None:
    """Write `df` as Parquet with a `_SUCCESS` marker, overwriting any previous attempt."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(folder, "overwrite", compression=COMPRESSION)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker written by `write_parquet_folder`."""
    return exists(spark, f"{folder}/_SUCCESS")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless `path` already exists."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote during the current run."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or empty, for example after an interrupted write."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode() or None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding those Spark hides, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet data at `path`, which may be a folder or a single file.

    Unless `options` sets another limit, a backlog is split into micro-batches of `MAX_BATCH_BYTES`, so a failure
    requires reprocessing only one batch rather than the whole run.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    file_system, hadoop_path = resolve(spark, path)
    if file_system.isFile(hadoop_path):
        # Spark cannot stream a single file path, but accepts a glob that matches only that file.
        parent, _, name = qualify_path(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class ParquetFolder:
    """A stream's Parquet output folder, which is safe to read before the first write."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the folder does not exist yet."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


class BatchFolder(ParquetFolder):
    """An append-only sink with idempotent writes keyed by batch name."""

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write `df` as the named batch."""
        write_parquet_folder(
            conform_to_schema(df, self.schema), self.folder_of(batch_name)
        )

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been fully written."""
        return is_write_complete(self.spark, self.folder_of(batch_name))

    def read_batches(self, batch_names: list[str]) -> DataFrame:
        """Read the named batches."""
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder_of, batch_names)
        )

    def folder_of(self, batch_name: str) -> str:
        """Return the path of the batch's partition folder."""
        return f"{self.path}/batch={batch_name}"
