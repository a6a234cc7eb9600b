"""Working folders under `spark.checkpoint.dir`, where intermediate results outlive any executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonewatt.session import default_settings, is_local
from zonewatt.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a result is materialized. By default they remain until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so that they are computed only once.

    This truncates the lineage, freezes random or fetched values, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


class ScratchTables:
    """Temporary tables that a job materializes in the shared folder and can delete when done."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._paths: dict[str, DataFrame | None] = {}

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and track the resulting table for cleanup. See `materialize`."""
        path = self._new_path()
        self._paths[path] = _write_and_read(rows, path)
        return self._paths[path]

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `save`, but also return the row count."""
        rows, observation = observe_row_count(rows)
        return self.save(rows), observation.get["rows"]

    def save_partitioned(
        self, rows: DataFrame, key: str, num_partitions: int
    ) -> DataFrame:
        """Like `save`, but bucket the table by `key`, so that joining or grouping by that key does not shuffle it."""
        spark = self._spark
        path = self._new_path()
        table_name = f"scratch_{uuid.uuid4().hex}"
        num_buckets = min(
            num_partitions,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {{path}}",
            path=path,
        )
        try:
            rows.write.insertInto(table_name)
            self._paths[path] = spark.table(table_name)
        finally:
            # Bucketing metadata can only come from the catalog. After the drop, the DataFrame retains it
            # and the data files remain.
            spark.sql(f"DROP TABLE {table_name}")
        return self._paths[path]

    def discard(self, *tables: DataFrame) -> None:
        """Delete any of `tables` that were saved by this instance. They cannot be read afterwards."""
        for path in [
            path
            for path, saved in self._paths.items()
            if any(saved is table for table in tables)
        ]:
            self._remove(path)

    def discard_all(self) -> None:
        """Delete all tables saved by this instance."""
        for path in list(self._paths):
            self._remove(path)

    def _new_path(self) -> str:
        path = new_scratch_path(self._spark, self._label)
        self._paths[path] = None
        return path

    def _remove(self, path: str) -> None:
        del self._paths[path]
        files.delete_folder(self._spark, path)


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[ScratchTables]:
    """Yield a `ScratchTables` that is cleaned up on exit. Call `materialize` on the result before leaving the block."""
    scratch = ScratchTables(spark, label)
    try:
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            yield scratch
    finally:
        scratch.discard_all()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation whose "rows" metric holds the row count after a write."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="zonewatt-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
