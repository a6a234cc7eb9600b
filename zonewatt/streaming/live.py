"""Streaming jobs that ingest the topic into the keyed table and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonewatt.functions.times import utc_day
from zonewatt.operators.messages import (
    VALID,
    validate_messages,
    flatten_records,
    get_rejected_messages,
    to_typed_readings,
)
from zonewatt.schemas import RECORD_ID, RECORD_ORDER, get_schema_fuels
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.tables import UpsertTable
from zonewatt.sources.topic import Topic
from zonewatt.streaming.run import StreamingJob, StreamRun
from zonewatt.workspace import cached


def upsert_live_readings(
    topic: Topic, table: UpsertTable, quarantine: BatchFolder, run: StreamRun
) -> StreamingQuery:
    """Upsert valid messages into `table` by id, and write all other records to `quarantine`.

    The stream is stateless and parses each record once. Only invalid records retain their raw value after
    parsing, so the batch cached for both sinks is a fraction of the input size.
    """

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            table.upsert(batch.filter(F.col("verdict") == VALID))
            quarantine.write(get_rejected_messages(batch), batch_name)

    table.create()
    raw_value = F.when(F.col("verdict") != VALID, F.col("msg_value")).alias("msg_value")
    validated = to_typed_readings(
        validate_messages(run.subscribe(topic)), get_schema_fuels(table.schema)
    )
    return run.for_each_batch(
        validated.select(*table.schema.names, *RECORD_ORDER, "verdict", raw_value),
        write_batch,
    )


def append_flat_rows(topic: Topic, location: str, run: StreamRun) -> StreamingJob:
    """Append each flattened record, with its partition and offset, to the folder `location` exactly once."""
    return run.append_to_folder(
        flatten_records(run.subscribe(topic), *RECORD_ID), location
    )


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Flatten each record, valid or not, into an archive row with its partition, offset and publish day."""
    return flatten_records(
        records, *RECORD_ID, utc_day("msg_time").alias("publish_day")
    )


def append_to_archive(topic: Topic, archive: str, run: StreamRun) -> StreamingJob:
    """Append every record to `archive`, partitioned by publish day, to preserve it beyond the topic's retention."""
    return run.append_to_folder(
        to_archive_rows(run.subscribe(topic)), archive, "publish_day"
    )
