"""Repair and republish quarantined records whose only problem is number formatting."""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, MapType, StringType

from zonewatt.functions.json_text import rewrite_values
from zonewatt.functions.text import full_match
from zonewatt.operators.messages import VALID, validate_messages, decode_record_value
from zonewatt.operators.skew import join_lookup
from zonewatt.schemas import (
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    RECORD_ID,
    RECORD_ORDER,
    extend_schema,
)
from zonewatt.sources import files
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.topic import Topic, get_record_header, to_records
from zonewatt.workspace import scratch_space

LEDGER_SCHEMA = extend_schema(
    POSITION_SCHEMA,
    action=StringType(),
    id=StringType(),
    message=StringType(),
    last=BooleanType(),
)

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INT_FIELDS = [
    field.name
    for field in MESSAGE_SCHEMA
    if field.dataType == IntegerType() and field.name != "zoneid"
]
_MAP_FIELDS = [
    field.name for field in MESSAGE_SCHEMA if isinstance(field.dataType, MapType)
]


def replay_quarantine(quarantine: BatchFolder, topic: Topic) -> DataFrame:
    """Process each quarantined record once, and return the position and `action` of all records processed so far.

    A record is `unmendable` if it is still invalid after `repair_numbers`, and `superseded` if a later valid message has
    the same id. The rest are `republished` in order, keyed by id, with their `original_position` in the headers.
    The quarantine is not modified. Actions are written to the ledger at `<quarantine>_settled` before publishing, so
    the next run can complete an interrupted one.
    """
    spark = topic.spark
    ledger = BatchFolder(
        spark, f"{files.qualify_path(spark, quarantine.path)}_settled", LEDGER_SCHEMA
    )
    n_runs = sum(
        ledger.has(f"replay-{run}")
        for run in range(len(files.list_names(spark, ledger.path)))
    )
    _publish_once(ledger, f"replay-{n_runs - 1}", topic)
    processed_df = ledger.read_batches([f"replay-{run}" for run in range(n_runs)])
    pending_df = (
        quarantine.read()
        .dropDuplicates(list(RECORD_ID))
        .join(processed_df, list(RECORD_ID), "left_anti")
    )
    with scratch_space(spark, "mended") as scratch:
        repaired_df, n_pending = scratch.save_counted(_repair_records(pending_df))
        if n_pending:
            ledger.write(_assign_replay_actions(repaired_df, topic), f"replay-{n_runs}")
    _publish_once(ledger, f"replay-{n_runs}", topic)
    return ledger.read().select(*RECORD_ID, "action")


def repair_numbers(message: Column) -> Column:
    """Round fractional or quoted numbers in a JSON object's int and map fields to the nearest 32-bit integer.

    Ties round away from zero. The rest of the message is preserved verbatim.
    """

    def repair_field(name: Column, value: Column) -> Column:
        is_map = name.isin(_MAP_FIELDS) & value.startswith("{")
        repaired_map = rewrite_values(value, lambda _, entry: _round_to_int(entry))
        return F.when(name.isin(_INT_FIELDS), _round_to_int(value)).when(
            is_map, repaired_map
        )

    return rewrite_values(message, repair_field)


def original_position() -> Column:
    """Return a republished record's original position from its headers, or null for any other record."""
    time, partition, offset = (
        get_record_header(f"origin_{name}").try_cast("long") for name in RECORD_ORDER
    )
    position = F.struct(F.timestamp_micros(time), partition, offset).cast(
        POSITION_SCHEMA
    )
    return F.when(offset.isNotNull(), position)


def _round_to_int(value: Column) -> Column:
    unquoted = F.get(
        F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>"), 0
    )
    number = F.when(value.startswith('"'), unquoted).otherwise(value)
    magnitude = F.when(
        full_match(number, _JSON_NUMBER), F.abs(number.try_cast("double"))
    )
    # Casting to decimal rounds exactly but expands extreme exponents digit by digit, so check the magnitude first.
    return (
        F.when(magnitude < 0.1, 0)
        .when(magnitude < 2.0**32, number.try_cast("decimal(11)").try_cast("int"))
        .cast("string")
    )


def _repair_records(records_df: DataFrame) -> DataFrame:
    """Return each record's position, plus its `id` and `message` if it is valid after repair."""
    repaired_value = F.when(
        F.col("reason") == "type_mismatch", repair_numbers(decode_record_value())
    )
    # explode() prevents Spark from inlining the repair expression everywhere the value is referenced.
    validated_df = validate_messages(
        records_df.select(
            *RECORD_ORDER, F.explode(F.array(repaired_value)).alias("msg_value")
        )
    )
    is_valid = F.col("verdict") == VALID
    return validated_df.select(
        *RECORD_ORDER,
        F.when(is_valid, F.lower("id")).alias("id"),
        F.when(is_valid, decode_record_value()).alias("message"),
    )


def _assign_replay_actions(repaired_df: DataFrame, topic: Topic) -> DataFrame:
    position = F.struct(*RECORD_ORDER)
    repairable_df = repaired_df.filter(F.isnotnull("id"))
    valid_df = validate_messages(topic.read()).filter(F.col("verdict") == VALID)
    valid_df = valid_df.select(
        F.lower("id").alias("id"),
        F.coalesce(original_position(), position).alias("valid_at"),
    )
    latest_repaired_df = repairable_df.groupBy("id").agg(
        F.max(position).alias("last_mended")
    )
    latest_valid_df = valid_df.groupBy("id").agg(F.max("valid_at").alias("newest"))
    actions_df = join_lookup(
        repairable_df, latest_repaired_df.join(latest_valid_df, "id", "left"), ["id"]
    ).withColumns(
        {
            "action": F.when(F.col("newest") > position, "superseded").otherwise(
                "republished"
            ),
            "last": position == F.col("last_mended"),
        }
    )
    unrepairable_df = repaired_df.filter(F.isnull("id")).withColumn(
        "action", F.lit("unmendable")
    )
    return actions_df.unionByName(unrepairable_df, allowMissingColumns=True)


def _publish_once(ledger: BatchFolder, batch_name: str, topic: Topic) -> None:
    """Publish a pending batch, sending each id's latest message last since brokers do not order writes across tasks."""
    marker_path = f"{ledger.folder_of(batch_name)}/_published"
    if not ledger.has(batch_name) or files.exists(topic.spark, marker_path):
        return
    origin_headers = {f"origin_{name}": F.col(name) for name in RECORD_ID} | {
        "origin_msg_time": F.unix_micros("msg_time")
    }
    republish_df = ledger.read_batches([batch_name]).filter(
        F.col("action") == "republished"
    )
    for phase, is_last in (("earlier", False), ("last", True)):
        sorted_df = republish_df.filter(F.col("last") == is_last).orderBy(
            "id", *RECORD_ORDER
        )
        topic.publish(
            to_records(sorted_df, "id", **origin_headers),
            f"{zlib.crc32(ledger.path.encode()):x}-{batch_name}-{phase}",
        )
    files.write_text(topic.spark, marker_path, batch_name)
