"""Split a topic's records by validity, and republish stored readings to a topic."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.operators.messages import VALID, validate_messages, encode_readings
from zonewatt.schemas import MESSAGE_SCHEMA, RECORD_ORDER
from zonewatt.sources.topic import Topic, to_records


class ValidationResult(NamedTuple):
    """Valid messages with all parsed fields, and rejected records with their raw value and `reason`."""

    valid: DataFrame
    quarantine: DataFrame


def split_by_validity(topic: Topic, location: str) -> ValidationResult:
    """Write the `outcome=valid` and `outcome=quarantine` partitions under `<location>/records`, and return both.

    A single write produces both partitions, so the topic is parsed once and each record lands in exactly one.
    """
    is_valid = F.col("verdict") == VALID
    validated_df = validate_messages(topic.read()).select(
        *RECORD_ORDER,
        *MESSAGE_SCHEMA.names,
        F.length("msg_value").alias("value_bytes"),
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
        F.when(~is_valid, F.col("verdict")).alias("reason"),
        F.when(is_valid, "valid").otherwise("quarantine").alias("outcome"),
    )
    path = f"{location}/records"
    validated_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "outcome"
    )
    saved_df = topic.spark.read.schema(validated_df.schema).parquet(path)
    quarantine_columns = (
        *RECORD_ORDER,
        "id",
        "zone",
        "value_bytes",
        "msg_value",
        "reason",
    )
    return ValidationResult(
        valid=saved_df.filter(F.col("outcome") == "valid").drop(
            "msg_value", "reason", "outcome"
        ),
        quarantine=saved_df.filter(F.col("outcome") == "quarantine").select(
            *quarantine_columns
        ),
    )


def republish_readings(readings_df: DataFrame, topic: Topic) -> None:
    """Publish one message per stored reading to `topic`, keyed by zone, to backfill a late-joining consumer."""
    topic.publish(to_records(encode_readings(readings_df)), uuid.uuid4().hex)
