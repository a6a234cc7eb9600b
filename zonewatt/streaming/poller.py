"""Long-running streaming jobs that poll zones and publish the responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from zonewatt.functions.text import derived_uuid
from zonewatt.jobs.poll import poll_zones
from zonewatt.operators.polls import (
    call_failure_reason,
    get_registered_ids,
    enrich_message,
)
from zonewatt.operators.skew import join_lookup
from zonewatt.schemas import CALL_SCHEMA, extend_schema
from zonewatt.sources.files import BatchFolder, stream_parquet
from zonewatt.sources.registry import read_registry
from zonewatt.sources.service import Transport
from zonewatt.sources.topic import Topic, to_records
from zonewatt.streaming.run import StreamRun
from zonewatt.workspace import cached, materialize, scratch_space

FAILED_CALL_SCHEMA = extend_schema(CALL_SCHEMA, error=StringType())


def publish_responses(
    calls_path: str,
    registry: DataFrame,
    topic: Topic,
    failed_calls_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Enrich and publish successful responses from `calls_path`, and write failed calls to `failed_calls_path`.

    Message ids are derived from the batch name and request id, so they are stable across task and batch retries.
    Each record's `request_id` header identifies the originating call. The registry is read once per run.
    """
    failed_calls = BatchFolder(topic.spark, failed_calls_path, FAILED_CALL_SCHEMA)
    zone_ids = materialize(get_registered_ids(registry), "zone_ids")

    def write_batch(calls: DataFrame, batch_name: str) -> None:
        with cached(calls.withColumn("error", call_failure_reason())) as validated:
            successful_calls = join_lookup(
                validated.filter(F.isnull("error")), zone_ids, ["zone"]
            )
            message_id = derived_uuid(F.lit(batch_name), F.col("request_id"))
            messages = successful_calls.withColumn(
                "message", enrich_message(message_id, F.col("registered_id"))
            )
            topic.publish(
                to_records(messages, request_id=F.col("request_id")), batch_name
            )
            failed_calls.write(validated.filter(F.isnotnull("error")), batch_name)

    return run.for_each_batch(
        stream_parquet(topic.spark, calls_path, CALL_SCHEMA), write_batch
    )


def start_polling(
    registry_path: str, transport: Transport, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Poll all zones once every `run.interval`. The registry is reloaded on each trigger to pick up changes."""

    def poll(_tick: DataFrame, batch_name: str) -> None:
        with scratch_space(topic.spark, "polls") as scratch:
            poll_zones(
                read_registry(topic.spark, registry_path),
                transport,
                topic,
                batch_name,
                scratch,
            )

    ticks = topic.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    return run.for_each_batch(ticks, poll)
