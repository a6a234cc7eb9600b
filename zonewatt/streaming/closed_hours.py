"""Hourly aggregates emitted once when each window closes, with state kept only for open windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from zonewatt.functions.times import HOUR, period_number, seconds_between
from zonewatt.operators.messages import get_valid_messages
from zonewatt.schemas import (
    LIVE_SCHEMA,
    POLL_TIME,
    POSITION_SCHEMA,
    SIDES,
    extend_schema,
    select_fields,
    build_schema,
)
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import Topic
from zonewatt.streaming.run import StreamingJob, StreamRun
from zonewatt.workspace import cached

_MESSAGE_SCHEMA = StructType(
    [
        *POSITION_SCHEMA,
        *select_fields(
            LIVE_SCHEMA,
            "id",
            "zone",
            POLL_TIME,
            "consumption_total",
            "production_total",
        ),
    ]
)
_AGGREGATIONS = {
    "sum": (F.sum, LongType()),
    "min": (F.min, IntegerType()),
    "max": (F.max, IntegerType()),
}
# One batch's partial aggregates for a zone and open hour. Hours are counted from the epoch; times are epoch seconds.
_PARTIAL_AGGREGATE_SCHEMA = build_schema(
    zone=StringType(),
    hour=LongType(),
    batch_name=StringType(),
    first_open_hour=LongType(),
    last_poll=LongType(),
    n_readings=LongType(),
    **{
        f"{agg_name}_{side.name}": data_type
        for side in SIDES
        for agg_name, (_, data_type) in _AGGREGATIONS.items()
    },
)


def emit_closed_hours(
    topic: Topic, location: str, run: StreamRun, max_delay: int = 2 * HOUR
) -> StreamingJob:
    """Append each zone's hourly aggregates to `<location>/hours` once the window closes.

    A window closes once an accepted message was polled at least `2 * max_delay` seconds after its end. Each valid
    message is either aggregated or written to `<location>/set_aside` with a `reason`: `delayed` if its publish and poll
    times differ by more than `max_delay`, or `hour_closed` if it arrived too late, e.g. from a lagging partition.

    A backlog may be read out of order, so a run that drains one closes windows only at the end. The usual batch
    size limits still apply, and each batch stores one row per zone and hour.
    """
    store = HourlyWindowStore(topic.spark, location, max_delay)
    store.finish_interrupted_closing()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        store.add(batch_df, batch_name)
        if not run.until_drained:
            store.close_final_hours()

    query = run.for_each_batch(
        get_valid_messages(run.subscribe(topic)).select(_MESSAGE_SCHEMA.names),
        process_batch,
    )
    if run.until_drained:
        store.close_final_hours()
    return StreamingJob(store.hours, query)


class HourlyWindowStore:
    """Stores emitted `hours`, rejected messages (`set_aside`) and `open_hours`. Steps can be retried after a crash."""

    def __init__(self, spark: SparkSession, location: str, max_delay: int):
        self._max_delay = max_delay
        self.open_hours = KeyedTable(
            spark,
            f"{location}_open",
            _PARTIAL_AGGREGATE_SCHEMA,
            ["zone", "hour", "batch_name"],
        )
        self.open_hours.create()
        self.hours = BatchFolder(
            spark, f"{location}/hours", _figures(self.open_hours.read()).schema
        )
        self.set_aside = BatchFolder(
            spark,
            f"{location}/set_aside",
            extend_schema(_MESSAGE_SCHEMA, reason=StringType()),
        )

    def add(self, messages: DataFrame, batch_name: str) -> None:
        """Aggregate or reject each message in a batch. Writing the rejected messages commits the batch."""
        if self.set_aside.has(batch_name):
            return
        first_open_hour = F.lit(
            self.open_hours.read().agg(F.max("first_open_hour")).first()[0]
        )
        hour = period_number(POLL_TIME, HOUR)
        delay = F.abs(seconds_between(POLL_TIME, "msg_time"))
        reason = F.when(delay > self._max_delay, "delayed").when(
            hour < first_open_hour, "hour_closed"
        )
        with cached(messages.withColumn("reason", reason)) as classified_df:
            by_hour = classified_df.filter(F.isnull("reason")).groupBy(
                "zone", hour.alias("hour")
            )
            partials_df = by_hour.agg(
                F.max(F.unix_seconds(POLL_TIME)).alias("last_poll"),
                F.count("*").alias("n_readings"),
                *(
                    agg_fn(f"{side.name}_total").alias(f"{name}_{side.name}")
                    for side in SIDES
                    for name, (agg_fn, _) in _AGGREGATIONS.items()
                ),
            )
            batch_metadata = {
                "batch_name": F.lit(batch_name),
                "first_open_hour": first_open_hour,
            }
            self.open_hours.upsert(partials_df.withColumns(batch_metadata))
            self.set_aside.write(
                classified_df.filter(F.isnotnull("reason")), batch_name
            )

    def close_final_hours(self) -> None:
        """Emit the windows older than the watermark, then evict them from the state."""
        partials_df = self.open_hours.read()
        min_hour, last_poll, prev_watermark = partials_df.agg(
            F.min("hour"), F.max("last_poll"), F.max("first_open_hour")
        ).first()
        if (
            min_hour is None
            or (watermark := (last_poll - 2 * self._max_delay) // HOUR)
            == prev_watermark
        ):
            return
        if not self.hours.has(self._closing_name()):
            self.hours.write(
                _figures(partials_df.filter(F.col("hour") < watermark)),
                self._closing_name(),
            )
        open_df = partials_df.filter(F.col("hour") >= watermark).withColumn(
            "first_open_hour", F.lit(watermark)
        )
        self.open_hours.overwrite(open_df)
        self.open_hours.remove_own_writes(before=self.open_hours.generation())

    def finish_interrupted_closing(self) -> None:
        """Evict windows that a previous run emitted just before crashing, so they accept no further messages."""
        if self.hours.has(self._closing_name()):
            self.close_final_hours()

    def _closing_name(self) -> str:
        return f"generation-{self.open_hours.generation()}"


def _figures(partials_df: DataFrame) -> DataFrame:
    def build_aggs(side: str) -> list[Column]:
        mean = F.sum(f"sum_{side}") / F.sum("n_readings")
        min_max = (
            agg_fn(f"{name}_{side}").alias(f"{name}_{side}")
            for name, agg_fn in (("min", F.min), ("max", F.max))
        )
        return [mean.alias(f"avg_{side}"), *min_max]

    by_hour = partials_df.groupBy(
        "zone", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.sum("n_readings").alias("n_readings"),
        *(expr for side in SIDES for expr in build_aggs(side.name)),
    )
