"""Individual pipeline steps, from the web service to the warehouse, for inspecting each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.functions.json_text import parse_object
from zonewatt.functions.power import unpivot_fuels
from zonewatt.functions.text import derived_uuid
from zonewatt.functions.times import format_poll_time
from zonewatt.jobs.archive import PREVIEW_ROWS, query_archive, rebuild_archive
from zonewatt.jobs.warehouse import export_to_warehouse
from zonewatt.operators import messages, polls
from zonewatt.operators.conform import archive_casts, conform_to_schema
from zonewatt.plans.dataset import Dataset, Sandbox
from zonewatt.schemas import (
    CONSUMPTION,
    LIVE_SCHEMA,
    MESSAGE_SCHEMA,
    POLL_TIME,
    PRODUCTION,
    RECORD_ID,
    RECORD_ORDER,
    TOTALS,
    WAREHOUSE_SCHEMA,
    select_fields,
)
from zonewatt.sources.registry import read_registry
from zonewatt.sources.service import RecordedTransport
from zonewatt.sources.topic import to_records
from zonewatt.streaming.live import append_flat_rows, upsert_live_readings

ROWS_PER_ZONE_SQL = "SELECT zone, count(*) AS n_rows, avg(consumption_total) AS avg_mw FROM archive GROUP BY zone"


def zone_registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone and id of each entry in the registry's JSON file."""
    registry = read_registry(spark, Sandbox(spark, data_dir).copy_registry())
    return registry.select(
        polls.registry_zone().alias("zone"), F.col("id").alias("zoneid")
    )


def snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the response for each registry entry from the recorded calls."""
    dataset = Dataset(spark, data_dir)
    return RecordedTransport(dataset.calls()).fetch(
        polls.build_poll_requests(dataset.registry())
    )


def zone_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registered id of the zone requested by each call."""
    dataset = Dataset(spark, data_dir)
    return polls.with_registered_id(
        dataset.calls().select("request_id", "zone"), dataset.registry()
    )


def ingest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's fetch timestamp as its poll time."""
    return (
        Dataset(spark, data_dir)
        .calls()
        .select("request_id", format_poll_time("fetched_at").alias(POLL_TIME))
    )


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic message id for each call."""
    return (
        Dataset(spark, data_dir)
        .calls()
        .select("request_id", derived_uuid(F.col("request_id")).alias("id"))
    )


def json_add_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each successful response with its poll time, id and zone id."""
    dataset = Dataset(spark, data_dir)
    successful = polls.with_registered_id(
        dataset.calls().filter(polls.call_failure_reason().isNull()), dataset.registry()
    )
    message = polls.enrich_message(
        derived_uuid(F.col("request_id")), F.col("registered_id")
    )
    return successful.select("request_id", "zone", message.alias("message"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored reading as a JSON message."""
    return messages.encode_readings(Dataset(spark, data_dir).live())


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish successful responses unchanged, then read their keys and values back from the topic."""
    sandbox = Sandbox(spark, data_dir)
    topic = sandbox.new_topic()
    successful = sandbox.data.calls().filter(polls.call_failure_reason().isNull())
    topic.publish(
        to_records(successful.withColumnRenamed("body", "message")), "answers"
    )
    return topic.read().select(
        messages.decode_record_key().alias("key"),
        messages.decode_record_value().alias("value"),
    )


def topic_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained records as a batch, with keys and values hex-encoded."""
    return _hex_encode_records(Dataset(spark, data_dir).records())


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained records as a stream, with keys and values hex-encoded."""
    sandbox = Sandbox(spark, data_dir)
    records = sandbox.drain.subscribe(sandbox.data.topic())
    return _hex_encode_records(
        sandbox.drain.append_to_folder(records, sandbox.path("records")).output.read()
    )


def record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key and value to strings; invalid UTF-8 becomes null."""
    text_columns = {
        "key": messages.decode_record_key(),
        "value": messages.decode_record_value(),
    }
    decoded = (
        F.try_validate_utf8(column).alias(name) for name, column in text_columns.items()
    )
    return Dataset(spark, data_dir).records().select(*RECORD_ID, *decoded)


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's response body with the message schema."""
    calls = Dataset(spark, data_dir).calls()
    return calls.select(
        "request_id", parse_object(F.col("body"), MESSAGE_SCHEMA)
    ).select("request_id", "parsed.*")


def struct_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each record's 19 fields into columns, accepting both quoted and unquoted zone ids."""
    return messages.parse_messages(Dataset(spark, data_dir).records()).select(
        *RECORD_ID, *MESSAGE_SCHEMA.names
    )


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would be quarantined, with their hex-encoded value and rejection reason."""
    invalid = messages.get_rejected_messages(
        messages.validate_messages(Dataset(spark, data_dir).records())
    )
    return invalid.withColumn("msg_value", F.hex("msg_value"))


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the non-null fuel map values per side and fuel."""
    fuel_values = unpivot_fuels(lambda side, fuel: f"{side.field}['{fuel}'] AS mw")
    by_fuel = (
        messages.parse_messages(Dataset(spark, data_dir).records())
        .select(fuel_values)
        .groupBy("side", "fuel")
    )
    return by_fuel.agg(F.count("mw").alias("n_found"), F.sum("mw").alias("sum_mw"))


def identity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's id, zone id, zone and poll time without validation."""
    return _read_flattened(spark, data_dir, "id", "zoneid", "zone", POLL_TIME)


def flatten_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's consumption map into ten columns."""
    return _read_flattened(spark, data_dir, *CONSUMPTION.columns())


def flatten_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's production map into ten columns."""
    return _read_flattened(spark, data_dir, *PRODUCTION.columns())


def rename_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's four totals, renamed to their output column names."""
    return _read_flattened(spark, data_dir, *TOTALS)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record and fill numeric nulls with 0."""
    return messages.flatten_records(Dataset(spark, data_dir).records(), *RECORD_ID)


def stream_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same flattened rows as `fill_numeric_nulls` with a streaming query."""
    sandbox = Sandbox(spark, data_dir)
    return append_flat_rows(
        sandbox.data.topic(), sandbox.path("flat_rows"), sandbox.drain
    ).output.read()


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the archive, enforcing the declared types so a quoted zone id becomes 0."""
    sandbox = Sandbox(spark, data_dir)
    return rebuild_archive(
        sandbox.data.topic(), sandbox.copy_archive(), strict_zoneid=True
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's Parquet files as stored."""
    return Dataset(spark, data_dir).archive()


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the archive view for the row count and mean consumption per zone."""
    return query_archive(
        spark, Dataset(spark, data_dir).path("archive_readings"), ROWS_PER_ZONE_SQL
    )


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of the archive."""
    archive = Dataset(spark, data_dir).archive()
    return archive.orderBy(*map(F.asc_nulls_last, archive.columns)).limit(PREVIEW_ROWS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive's rows to the keyed table's column order and types."""
    return conform_to_schema(
        Dataset(spark, data_dir).archive().withColumns(archive_casts()), LIVE_SCHEMA
    )


def keyed_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun table creation on the existing keyed table and read it through the catalog."""
    live = Sandbox(spark, data_dir).copy_live_table()
    live.create()
    return spark.table(live.name)


def keyed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic stream into an empty keyed table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    live = sandbox.new_live_table()
    upsert_live_readings(sandbox.data.topic(), live, sandbox.quarantine, sandbox.drain)
    return live.read()


def keyed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current rows of the keyed table."""
    return Sandbox(spark, data_dir).copy_live_table().read()


def id_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the id and zone id of each stored reading to the warehouse's types."""
    return conform_to_schema(
        Dataset(spark, data_dir).live(), select_fields(WAREHOUSE_SCHEMA, "id", "zoneid")
    )


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun warehouse table creation, which preserves existing rows, and return the table."""
    warehouse = Sandbox(spark, data_dir).copy_warehouse()
    warehouse.create()
    return warehouse.read()


def warehouse_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial export into a new warehouse table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.new_warehouse()
    export_to_warehouse(sandbox.data.live(), warehouse)
    return warehouse.read()


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count reported by an export alongside the warehouse's actual row count."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.new_warehouse()
    n_reported = export_to_warehouse(sandbox.data.live(), warehouse)
    return warehouse.read().agg(
        F.lit(n_reported).cast("long").alias("n_reported"),
        F.count("*").alias("n_stored"),
    )


def _hex_encode_records(records: DataFrame) -> DataFrame:
    return records.select(
        *RECORD_ORDER,
        *(F.hex(column).alias(column) for column in ("msg_key", "msg_value")),
    )


def _read_flattened(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parsed = messages.parse_messages(Dataset(spark, data_dir).records())
    return messages.flatten(parsed).select(*RECORD_ID, *columns)
