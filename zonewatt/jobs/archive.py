"""Build, query, merge and load the Parquet archive."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonewatt.operators.conform import archive_casts, conform_to_schema
from zonewatt.operators.messages import flatten_records
from zonewatt.schemas import ARCHIVE_SCHEMA, READING_COLUMNS
from zonewatt.sources.tables import Table
from zonewatt.sources.topic import Topic

log = logging.getLogger(__name__)

ARCHIVE_VIEW = "archive"
PREVIEW_ROWS = 20


class LoadReport(NamedTuple):
    """The number of rows loaded and, per column, the number of values set to null by a failed cast."""

    rows: int
    unconverted: dict[str, int]


def rebuild_archive(
    topic: Topic, archive_path: str, *, strict_zoneid: bool = False
) -> DataFrame:
    """Overwrite the archive with one flattened row per retained record, valid or not, and return the saved data.

    Runs as a single stage with no shuffle. Records that have expired from the topic are dropped from the archive;
    use `merge_archive` or the archive stream to preserve them.
    """
    flatten_records(
        topic.read(skip_expired=True), strict_zoneid=strict_zoneid
    ).write.mode("overwrite").parquet(archive_path)
    return query_archive(topic.spark, archive_path)


def query_archive(
    spark: SparkSession,
    archive_path: str,
    sql: str | None = None,
    view: str = ARCHIVE_VIEW,
) -> DataFrame:
    """Register the archive as the temporary view `view` and run `sql`, selecting all rows by default."""
    spark.read.parquet(archive_path).createOrReplaceTempView(view)
    return spark.sql(sql or f"SELECT * FROM {view}")


def show_preview(df: DataFrame) -> None:
    """Print the first `PREVIEW_ROWS` rows without truncating values."""
    df.show(PREVIEW_ROWS, truncate=False)


def merge_archive(topic: Topic, archive_path: str, target_path: str) -> DataFrame:
    """Write the deduplicated union of the archive and `topic` to the new directory `target_path`, and return it.

    The `origin` column records each row's source: `archive`, `topic` or `both`. The existing archive is not
    modified, so readers can keep using it until they switch to the completed `target_path`.
    """
    archive_df = conform_to_schema(
        topic.spark.read.parquet(archive_path), ARCHIVE_SCHEMA
    ).withColumn("archived", F.lit(True))
    topic_df = flatten_records(topic.read(skip_expired=True)).withColumn(
        "archived", F.lit(False)
    )
    origin = (
        F.when(F.bool_and("archived"), "archive")
        .when(F.bool_or("archived"), "both")
        .otherwise("topic")
    )
    merged_df = (
        archive_df.unionByName(topic_df)
        .groupBy(*READING_COLUMNS)
        .agg(origin.alias("origin"))
    )
    merged_df.write.parquet(target_path)
    return topic.spark.read.schema(merged_df.schema).parquet(target_path)


def load_archive(spark: SparkSession, archive_path: str, table: Table) -> LoadReport:
    """Overwrite the typed `table` with all archive rows. Invalid ids and timestamps become null."""
    casts = archive_casts()
    failure_counts = [
        F.count_if(F.isnotnull(name) & cast_expr.isNull()).alias(name)
        for name, cast_expr in casts.items()
    ]
    observation = Observation()
    table.create()
    n_rows = table.overwrite(
        spark.read.parquet(archive_path)
        .observe(observation, *failure_counts)
        .withColumns(casts)
    )
    report = LoadReport(n_rows, observation.get)
    log.info("Loaded %d rows; values that could not be converted: %s", *report)
    return report
