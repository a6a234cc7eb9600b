"""Queries for polling, publishing and the daily refresh, using recorded calls in place of the live API."""

from collections.abc import Callable
from dataclasses import replace
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.deployment import validate_trial_isolation, read_locations
from zonewatt.functions.times import utc_day
from zonewatt.jobs.poll import poll_zones
from zonewatt.jobs.refresh import refresh_warehouse
from zonewatt.jobs.topic import republish_readings
from zonewatt.operators.messages import (
    flatten_records,
    decode_record_key,
    decode_record_value,
)
from zonewatt.plans.dataset import Dataset, Sandbox
from zonewatt.reports import polling
from zonewatt.schemas import POLL_TIME, POLL_TIME_FIELD, READING_COLUMNS, TOTALS
from zonewatt.sources.registry import read_registry
from zonewatt.sources.service import RecordedTransport
from zonewatt.sources.topic import Topic, get_record_header
from zonewatt.streaming.poller import publish_responses


def ingest_poll_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each registry entry once and return every poll with its message read back from the topic."""
    sandbox = Sandbox(spark, data_dir)
    topic = sandbox.new_topic()
    polls = poll_zones(
        read_registry(spark, sandbox.copy_registry()),
        RecordedTransport(sandbox.data.calls()),
        topic,
    )
    polls_with_messages = _join_on_message_id(
        polls, _read_published_records(topic).select("id", POLL_TIME, "message")
    )
    return polls_with_messages.select(
        "zone", "zoneid", "request_id", "published", POLL_TIME, "id", "message"
    )


def ingest_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all recorded calls through the poller and return the published messages."""
    sandbox = Sandbox(spark, data_dir)
    topic = sandbox.new_topic()
    publish_responses(
        sandbox.data.path("api_responses"),
        sandbox.data.registry(),
        topic,
        sandbox.path("failed_calls"),
        sandbox.drain,
    )
    field_count = F.size(F.array_distinct(F.json_object_keys("message"))).alias(
        "field_count"
    )
    return _read_published_records(topic).select(
        "request_id", "zone", "zoneid", POLL_TIME, field_count, "id", "message"
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll, drain the topic and reload the warehouse, then return its control totals per zone and day."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy_registry()
    warehouse = sandbox.copy_warehouse()
    topic_location = sandbox.continuing("topic", "topic_records")
    live_location = sandbox.continuing("live", "live_readings")
    refresh_warehouse(sandbox.deployment(topic=topic_location, live=live_location))
    sums = (
        F.sum(F.zeroifnull(total)).alias(total.replace("_total", "_sum"))
        for total in TOTALS
    )
    by_day = warehouse.read().groupBy("zone", utc_day(POLL_TIME).alias("poll_day"))
    return by_day.agg(
        F.count("*").alias("n_rows"), F.max(POLL_TIME).alias("last_poll"), *sums
    )


def live_service_run(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    open_url: Callable = urlopen,
) -> DataFrame:
    """Run the daily refresh on the services in `config` and return each poll and whether it reached the warehouse.

    Locations missing from the TOML file, or all of them if no file is given, fall back to the recorded calls and
    empty sandbox directories. A sandbox source may not feed a real store, so test a new installation by enabling
    components in pipeline order: registry, service, topic, keyed table, warehouse.
    """
    locations = read_locations(config) if config else {}
    validate_trial_isolation(locations)
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy_registry()
    deployment = replace(sandbox.deployment(**locations), open_url=open_url)
    polls = refresh_warehouse(deployment).polls
    warehouse_ids = (
        deployment.warehouse().read().select("id", F.lit(True).alias("in_warehouse"))
    )
    return (
        _join_on_message_id(polls, warehouse_ids)
        .select(*polls.columns, "in_warehouse")
        .fillna(False, "in_warehouse")
    )


def readings_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings to a new topic and return each record's flattened row, key and message."""
    sandbox = Sandbox(spark, data_dir)
    topic = sandbox.new_topic()
    republish_readings(sandbox.data.live(), topic)
    flattened = flatten_records(
        topic.read(),
        decode_record_key().alias("record_key"),
        decode_record_value().alias("message"),
    )
    return flattened.select(*READING_COLUMNS, "record_key", "message")


def zone_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the registry entries, flagging problems that would cause failed or duplicate polls."""
    sandbox = Sandbox(spark, data_dir)
    return polling.validate_registry(
        read_registry(spark, sandbox.copy_registry()), sandbox.data.calls()
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API call outcomes per zone and day."""
    return polling.poll_outcomes(Dataset(spark, data_dir).calls())


def failed_poll_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last successful response as of each failed call."""
    return polling.find_failed_poll_fallbacks(Dataset(spark, data_dir).calls())


def _join_on_message_id(polls: DataFrame, df: DataFrame) -> DataFrame:
    """Left-join `polls` to `df` on `id`. Failed polls bypass the join to avoid skew from their null ids."""
    joined = polls.filter("published").join(df, "id", "left")
    return joined.unionByName(polls.filter("NOT published"), allowMissingColumns=True)


def _read_published_records(topic: Topic) -> DataFrame:
    """Read each record with its request id and the raw zone id, poll time and message id from its payload."""
    return topic.read().select(
        get_record_header("request_id").cast("long").alias("request_id"),
        decode_record_key().alias("zone"),
        decode_record_value().alias("message"),
        F.json_tuple(decode_record_value(), "zoneid", POLL_TIME_FIELD, "id").alias(
            "zoneid", POLL_TIME, "id"
        ),
    )
