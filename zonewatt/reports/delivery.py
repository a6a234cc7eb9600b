"""Message delivery audits: completeness, timeliness, schema drift and reconciliation across stores."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.json_text import (
    MEMBERS_SCHEMA,
    json_kind,
    mark_strings,
    parse_object,
    unmark_string,
)
from zonewatt.functions.text import to_uuid
from zonewatt.functions.times import HOUR, parse_poll_time, seconds_between, utc_day
from zonewatt.operators.messages import VALID, validate_messages, decode_record_value
from zonewatt.operators.series import OFFSET_BLOCK_BITS
from zonewatt.schemas import (
    FUELS,
    MESSAGE_SCHEMA,
    POLL_TIME,
    POLL_TIME_FIELD,
    SIDES,
    Side,
)


def audit_delivery(records: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Report the offset range, offset gaps, replays and late messages for each topic partition.

    A replay is a record whose value, valid or not, duplicates one published earlier in any partition. A valid message
    is late if it was published more than `late_after` seconds after its poll time.
    """
    return _compute_offset_coverage(records).join(
        _count_duplicate_and_late_records(records, late_after), "msg_partition"
    )


def _compute_offset_coverage(records: DataFrame) -> DataFrame:
    """Find offset gaps within fixed-size blocks, then between blocks, so no task sorts a whole topic partition."""

    def gap_before(start_column: str, end_column: str, *partition_by: str) -> Column:
        return (
            F.col(start_column)
            - F.lag(end_column).over(
                Window.partitionBy(*partition_by).orderBy(start_column)
            )
            - 1
        )

    return (
        records.withColumn("block", F.shiftright("msg_offset", OFFSET_BLOCK_BITS))
        .withColumn(
            "hole", gap_before("msg_offset", "msg_offset", "msg_partition", "block")
        )
        .groupBy("msg_partition", "block")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.max("hole").alias("hole"),
        )
        .withColumn(
            "hole",
            F.greatest("hole", gap_before("first", "last", "msg_partition"), F.lit(0)),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum("n").alias("n_records"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.max("last") - F.min("first") - F.sum("n") + 1).alias("n_missing"),
            F.max("hole").alias("longest_hole"),
        )
    )


def _count_duplicate_and_late_records(records: DataFrame, late_after: int) -> DataFrame:
    """Count duplicate (by SHA-256 of the value) and late records, pre-aggregating per partition before the shuffle."""
    delay = seconds_between(parse_poll_time(POLL_TIME_FIELD), "msg_time")
    has_original = (
        F.row_number().over(
            Window.partitionBy("digest").orderBy("first_seen", "msg_partition")
        )
        == 1
    )
    return (
        validate_messages(records)
        .groupBy("msg_partition", F.unhex(F.sha2("msg_value", 256)).alias("digest"))
        .agg(
            F.min("msg_time").alias("first_seen"),
            F.count("*").alias("n_copies"),
            F.count_if((F.col("verdict") == VALID) & (delay > late_after)).alias(
                "n_late"
            ),
        )
        .withColumn(
            "n_replays",
            F.when(F.isnotnull("digest"), F.col("n_copies") - has_original.cast("int")),
        )
        .groupBy("msg_partition")
        .agg(
            F.zeroifnull(F.sum("n_replays")).alias("n_replays"),
            F.sum("n_late").alias("n_late"),
        )
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """List every field name and JSON type found in the messages and their fuel maps, declared or not.

    The fixed schema silently drops unknown fields and nulls values of the wrong type. This report shows what is being
    lost and when it first appeared.
    """

    def parse_fuel_map(side: Side) -> Column:
        value = F.col("parsed")[f" {side.field}"]
        return F.when(value.startswith("{"), F.from_json(value, MEMBERS_SCHEMA))

    scopes = {"message": F.col("parsed")} | {
        side.name: parse_fuel_map(side) for side in SIDES
    }
    name = unmark_string(F.col("field_name"))
    is_declared = F.when(
        F.col("scope") == "message", name.isin(MESSAGE_SCHEMA.names)
    ).otherwise(name.isin(*FUELS))
    return (
        records.select(
            "msg_time",
            parse_object(mark_strings(decode_record_value()), MEMBERS_SCHEMA),
        )
        .select(
            "msg_time", *(members.alias(scope) for scope, members in scopes.items())
        )
        .unpivot("msg_time", list(scopes), "scope", "members")
        .select(
            "msg_time", "scope", F.explode_outer("members").alias("field_name", "value")
        )
        .filter(F.isnotnull("field_name"))
        .groupBy("scope", "field_name", json_kind(F.col("value")).alias("json_kind"))
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("n_records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("field_name", name)
    )


def reconcile_store_ids(
    messages: DataFrame, archive: DataFrame, live: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Count ids per poll day, grouped by which of the four stores contain them.

    An id present in one store but missing from the next was lost between them. Ids are compared in lower case, and
    each id's poll day comes from its earliest poll time in any store.
    """
    stores = {
        "in_topic": messages.select("id", POLL_TIME),
        "in_archive": archive.select(
            to_uuid("id").alias("id"), parse_poll_time(POLL_TIME).alias(POLL_TIME)
        ),
        "in_live": live.select(to_uuid("id").alias("id"), POLL_TIME),
        "in_warehouse": warehouse.select(to_uuid("id").alias("id"), POLL_TIME),
    }
    tagged_dfs = (df.withColumn("store", F.lit(store)) for store, df in stores.items())
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            utc_day(F.min(POLL_TIME)).alias("poll_day"),
            *(F.bool_or(F.col("store") == store).alias(store) for store in stores),
        )
        .groupBy("poll_day", *stores)
        .agg(F.count("*").alias("n_ids"))
    )
