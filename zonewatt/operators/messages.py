"""Parse, validate and flatten topic records into readings, and serialise them back. Supports batch and streaming."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from zonewatt.functions.json_text import parse_object, to_json_object
from zonewatt.functions.text import is_filled, is_uuid, to_int
from zonewatt.functions.times import (
    format_poll_time,
    parse_poll_time,
    parse_snapshot_time,
)
from zonewatt.schemas import (
    FUELS,
    MESSAGE_SCHEMA,
    POLL_TIME,
    POLL_TIME_FIELD,
    READING_COLUMNS,
    RECORD_ORDER,
    SIDES,
    TOTAL_FIELDS,
    extend_schema,
    fuel_columns,
    select_fields,
)

VALID = "valid"

_FLAT_FIELDS = (
    "id",
    "zoneid",
    "zone",
    POLL_TIME_FIELD,
    *(side.field for side in SIDES),
    *TOTAL_FIELDS.values(),
)


def decode_record_key() -> Column:
    """Decode the record key as a string."""
    return F.col("msg_key").cast("string")


def decode_record_value() -> Column:
    """Decode the record value as a string."""
    return F.col("msg_value").cast("string")


def parse_messages(
    records: DataFrame,
    *,
    strict_zoneid: bool = False,
    fields: Sequence[str] = tuple(MESSAGE_SCHEMA.names),
) -> DataFrame:
    """Parse each record once, adding the message `fields` (all 19 by default), `is_object` and `mismatch`.

    Pollers copy the zone id from the registry, where it is a string, so a quoted `zoneid` is cast to an integer
    by default. With `strict_zoneid` it is null unless it is a JSON integer. `zoneid` never sets `mismatch`.
    """
    parsed, zoneid = _build_parse_columns(strict_zoneid, tuple(fields))
    return (
        records.select("*", parsed)
        .selectExpr("* EXCEPT (parsed)", "parsed IS NOT NULL AS is_object", "parsed.*")
        .withColumn("zoneid", zoneid)
    )


def flatten(messages: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Add the flat reading columns (28 with the default `fuels`) to parsed messages. Missing values stay null."""
    fuel_exprs = (
        f"{side.field}['{fuel}'] AS {side.column(fuel)}"
        for side in SIDES
        for fuel in fuels
    )
    total_exprs = (f"{field} AS {total}" for total, field in TOTAL_FIELDS.items())
    return messages.withColumnRenamed(POLL_TIME_FIELD, POLL_TIME).selectExpr(
        "*", *fuel_exprs, *total_exprs
    )


def fill_nulls_with_zero(
    readings: DataFrame, fuels: Sequence[str] = FUELS
) -> DataFrame:
    """Replace null zone ids and measures with 0, matching how they are stored."""
    return readings.fillna(0, ["zoneid", *fuel_columns(fuels), *TOTAL_FIELDS])


def flatten_records(
    records: DataFrame, *leading_columns: Column | str, strict_zoneid: bool = False
) -> DataFrame:
    """Return one unvalidated, zero-filled reading per record, with `leading_columns` first."""
    messages = parse_messages(records, strict_zoneid=strict_zoneid, fields=_FLAT_FIELDS)
    return fill_nulls_with_zero(
        flatten(messages).select(*leading_columns, *READING_COLUMNS)
    )


def validate_messages(records: DataFrame) -> DataFrame:
    """Parse each record and add a `verdict` column with its first validation error, or `valid`."""
    return parse_messages(records).withColumn("verdict", _validation_status())


def to_typed_readings(messages: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Add the 28 reading columns to parsed messages using the keyed table's types, preserving other fields.

    The id is lowercased and the poll time is parsed as a timestamp. `snapshot_time` is the hour that the
    message describes, or null if it is missing.
    """
    return fill_nulls_with_zero(flatten(messages, fuels), fuels).withColumns(
        _typed_columns()
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the topic position, raw value and rejection `reason` of each message that failed validation."""
    invalid = validated.filter(F.col("verdict") != VALID)
    return invalid.select(*RECORD_ORDER, "msg_value", F.col("verdict").alias("reason"))


def get_valid_messages(records: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Return the records that pass validation, converted with `to_typed_readings`."""
    return to_typed_readings(
        validate_messages(records).filter(F.col("verdict") == VALID), fuels
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialise stored readings to `zone` and a JSON `message` containing the ten retained fields."""
    fields = {
        "id": F.col("id"),
        "zone": F.col("zone"),
        "zoneid": F.col("zoneid"),
        POLL_TIME_FIELD: format_poll_time(POLL_TIME),
        **{
            side.field: F.struct(
                *(F.col(side.column(fuel)).alias(fuel) for fuel in FUELS)
            )
            for side in SIDES
        },
        **{field: F.col(total) for total, field in TOTAL_FIELDS.items()},
    }
    return readings.select("zone", to_json_object(fields).alias("message"))


# Cached because these expressions never change and building them takes hundreds of JVM calls.
@cache
def _build_parse_columns(
    strict_zoneid: bool, fields: tuple[str, ...]
) -> tuple[Column, Column]:
    """Build the expressions that parse a record's value and convert its `zoneid` to an integer."""
    zoneid = F.col("zoneid")
    if strict_zoneid:
        # Parsing as an int would make the parser throw an expensive exception for every quoted id.
        zoneid_type = VariantType()
        zoneid_int = F.when(
            F.schema_of_variant(zoneid) == "BIGINT", zoneid.try_cast("int")
        )
    else:
        zoneid_type = StringType()
        zoneid_int = to_int(zoneid)
    return (
        parse_object(
            decode_record_value(),
            extend_schema(select_fields(MESSAGE_SCHEMA, *fields), zoneid=zoneid_type),
        ),
        zoneid_int,
    )


@cache
def _validation_status() -> Column:
    return (
        F.when(~F.col("is_object"), "unparseable")
        .when(F.col("mismatch"), "type_mismatch")
        .when(~is_uuid("id"), "bad_id")
        .when(~is_filled("zone"), "missing_zone")
        .when(parse_poll_time(POLL_TIME_FIELD).isNull(), "bad_time")
        .otherwise(VALID)
    )


@cache
def _typed_columns() -> dict[str, Column]:
    timestamps = {
        POLL_TIME: parse_poll_time(POLL_TIME),
        "snapshot_time": parse_snapshot_time("datetime"),
    }
    return {"id": F.lower("id"), **timestamps}
