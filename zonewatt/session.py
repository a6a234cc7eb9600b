"""Spark session setup for the CLI. The library also works with any caller-provided session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Stored JSON expands more than tenfold, so even small files are worth splitting across all cores.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}
TUNING_DEFAULTS = SMALL_FILE_SETTINGS | {
    # A single zone can be a hot key, so optimise skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default INT96 timestamps lack the statistics that time filters need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "zonewatt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, applying `TUNING_DEFAULTS` to any unset keys."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    set_defaults(spark, TUNING_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to two tasks per core, unless the session already sets a limit.

    By default Spark launches one task per folder, up to 10,000, and task startup costs far more than the listing.
    Spark lists files whenever it plans a query on the table, so the setting cannot be scoped to the write.
    """
    parallelism = 2 * spark.sparkContext.defaultParallelism
    set_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's location on the driver to the workers' PYTHONPATH, so imports work from any directory.

    This is sufficient on a single machine or shared file system. Otherwise, install the package or use `--py-files`.
    """
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to unset session config keys and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` with `set_defaults`, unsetting the applied keys on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
