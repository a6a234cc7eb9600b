"""Materialize named queries over the readings as tables partitioned by zone."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import sum_columns, as_long
from zonewatt.schemas import CONSUMPTION, MEASURES, POLL_TIME, PRODUCTION
from zonewatt.session import configure_listing_parallelism
from zonewatt.sources import files
from zonewatt.sources.tables import create_namespace, get_table_name

_SUBTABLE_MEASURES = {
    "consumption": [*CONSUMPTION.columns(), "consumption_total"],
    "production": [*PRODUCTION.columns(), "production_total"],
    "exchange": ["import_total", "export_total"],
}
SUBTABLE_QUERIES = {
    name: f"SELECT id, zone, {POLL_TIME}, {', '.join(measures)} FROM {{readings}}"
    for name, measures in _SUBTABLE_MEASURES.items()
}
# On local or mounted disks, Hadoop writes a checksum sidecar per file, and creating a zone's files costs more than
# writing their data. Skip the sidecars and verify Parquet page checksums instead. Other file systems are unaffected.
_PAGE_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


def save_subtables(
    readings_df: DataFrame, location: str, queries: Mapping[str, str] = SUBTABLE_QUERIES
) -> dict[str, DataFrame]:
    """Overwrite the table at `<location>/<name>` with each query's result, and return the saved tables by name.

    Queries read from `{readings}` and must select `zone`, the partition column, so zone filters can prune partitions.
    The rebalance hint keeps a small zone in one file and splits a skewed zone across tasks. Tables are saved
    concurrently, so one table's write overlaps with another's sequential partition commit and registration.
    """
    spark = readings_df.sparkSession
    configure_listing_parallelism(spark)
    save_table = inheritable_thread_target(spark)(_save_by_zone)
    futures = {}
    with ThreadPoolExecutor() as pool:
        for name, sql in queries.items():
            path = files.qualify_path(spark, f"{location}/{name}")
            create_namespace(spark, path)
            futures[name] = pool.submit(
                save_table, spark.sql(sql, readings=readings_df), path
            )
    return {name: spark.table(future.result()) for name, future in futures.items()}


def _save_by_zone(rows: DataFrame, path: str) -> str:
    table_name = get_table_name(rows.sparkSession, path)
    writer = rows.hint("rebalance", "zone").write.options(**_PAGE_CHECKSUM_OPTIONS)
    writer.saveAsTable(
        table_name,
        "parquet",
        "overwrite",
        "zone",
        path=path,
        partitionOverwriteMode="static",
    )
    return table_name


def compute_control_totals(subtables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, first and last poll time, and sum of all measures for each subtable and zone."""
    subtable_dfs = (
        df.select(
            F.lit(name).alias("subtable"),
            "zone",
            POLL_TIME,
            sum_columns(
                as_long(column) for column in df.columns if column in MEASURES
            ).alias("mw"),
        )
        for name, df in subtables.items()
    )
    return (
        reduce(DataFrame.unionByName, subtable_dfs)
        .groupBy("subtable", "zone")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(POLL_TIME).alias("first_poll"),
            F.max(POLL_TIME).alias("last_poll"),
            F.sum("mw").alias("control_sum"),
        )
    )
