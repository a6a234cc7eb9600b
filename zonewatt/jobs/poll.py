"""Poll every registered zone once and publish the responses."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.operators.polls import (
    call_failure_reason,
    build_poll_requests,
    enrich_message,
)
from zonewatt.sources.service import Transport
from zonewatt.sources.topic import Topic, to_records
from zonewatt.workspace import ScratchTables

log = logging.getLogger(__name__)


def poll_zones(
    registry_df: DataFrame,
    transport: Transport,
    topic: Topic,
    batch_name: str | None = None,
    scratch: ScratchTables | None = None,
) -> DataFrame:
    """Fetch the latest snapshot for each registry entry, enrich it and publish it to `topic`.

    Only 2xx responses with a JSON object body are published, and a failed poll does not affect the others.
    Enriched responses are materialized first, so retrying the publish neither calls the service again nor
    regenerates message ids. Pass your own `scratch` to be able to clean up the materialized data afterwards.

    Returns one row per poll: `zone`, `zoneid`, `request_id`, `http_status`, `published`, and either the
    message's `id` or the `error`.
    """
    is_success = F.isnull("error")
    polls_df = (scratch or ScratchTables(topic.spark, "polls")).save(
        transport.fetch(build_poll_requests(registry_df))
        .withColumn("error", F.coalesce("error", call_failure_reason()))
        .withColumn("id", F.when(is_success, F.expr("uuid()")))
        .withColumn(
            "message", F.when(is_success, enrich_message(F.col("id"), F.col("zoneid")))
        )
        .drop("body")
    )
    records_df = to_records(polls_df.filter(is_success), request_id=F.col("request_id"))
    topic.publish(records_df, batch_name or uuid.uuid4().hex)
    for status, error, count in (
        polls_df.filter(~is_success).groupBy("http_status", "error").count().collect()
    ):
        log.warning("%d polls failed with status %s: %s", count, status, error)
    return polls_df.select(
        "zone",
        "zoneid",
        "request_id",
        "http_status",
        is_success.alias("published"),
        "id",
        "error",
    )
