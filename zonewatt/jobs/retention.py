"""Limit the size of the keyed table by downsampling old readings to hourly means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from zonewatt.functions.times import HOUR, period_start
from zonewatt.operators.periods import in_last_days
from zonewatt.operators.readings import is_usable, filter_usable_readings
from zonewatt.schemas import POLL_TIME, TOTALS, build_schema
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.keyed import KeyedTable

MEAN_COLUMNS = {total: total.replace("_total", "_mw") for total in TOTALS}
HOURLY_SCHEMA = build_schema(
    zone=StringType(),
    period_start=TimestampType(),
    n_readings=LongType(),
    **dict.fromkeys(MEAN_COLUMNS.values(), DoubleType()),
)


def apply_retention(
    live_table: KeyedTable, location: str, retention_days: int = 7
) -> None:
    """Keep the last `retention_days` calendar days in `live_table` and downsample older readings to hourly means.

    Before any rows are deleted, the means are written to `<location>/hourly` and rows missing a zone or timestamp
    to `<location>/set_aside`. Both batches are named after the table generation, which the final overwrite
    advances, so a partially failed run can be retried without double counting.
    """
    stored_df = live_table.read(with_position=True)
    readings_df = filter_usable_readings(stored_df)
    is_recent = in_last_days(readings_df, POLL_TIME, retention_days)
    hourly_df = (
        readings_df.filter(~is_recent)
        .groupBy("zone", period_start(POLL_TIME, HOUR).alias("period_start"))
        .agg(
            F.count("*").alias("n_readings"),
            *(F.avg(total).alias(mean) for total, mean in MEAN_COLUMNS.items()),
        )
    )
    batch_name = f"generation-{live_table.generation()}"
    _hourly_folder(live_table.spark, location).write(hourly_df, batch_name)
    BatchFolder(live_table.spark, f"{location}/set_aside", live_table.schema).write(
        stored_df.filter(~is_usable()), batch_name
    )
    live_table.overwrite(stored_df.filter(is_usable() & is_recent))


def read_hourly_means(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per zone and downsampled hour, merging late readings from later runs by weighted average."""
    n_readings = F.sum("n_readings")
    weighted_means = (
        (F.sum(F.col(mean) * F.col("n_readings")) / n_readings).alias(mean)
        for mean in MEAN_COLUMNS.values()
    )
    return (
        _hourly_folder(spark, location)
        .read()
        .groupBy("zone", "period_start")
        .agg(n_readings.alias("n_readings"), *weighted_means)
    )


def read_tiered_history(live_table: KeyedTable, location: str) -> DataFrame:
    """Return the full history as one time series, with `tier` distinguishing `raw` readings from `hourly` means."""
    raw_df = filter_usable_readings(live_table.read()).select(
        F.lit("raw").alias("tier"),
        "zone",
        F.col(POLL_TIME).alias("period_start"),
        "id",
        F.lit(1).cast("long").alias("n_readings"),
        *(
            F.col(total).cast("double").alias(mean)
            for total, mean in MEAN_COLUMNS.items()
        ),
    )
    hourly_df = read_hourly_means(live_table.spark, location).withColumn(
        "tier", F.lit("hourly")
    )
    return raw_df.unionByName(hourly_df, allowMissingColumns=True)


def _hourly_folder(spark: SparkSession, location: str) -> BatchFolder:
    return BatchFolder(spark, f"{location}/hourly", HOURLY_SCHEMA)
