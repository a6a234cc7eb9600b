"""Conform DataFrames to a table schema by column name, and compute row-level diffs between tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt.functions.text import to_uuid
from zonewatt.functions.times import parse_poll_time
from zonewatt.schemas import POLL_TIME

CHANGE_ACTIONS = ("insert", "update", "delete")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name and cast them to its types. Raises if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def archive_casts() -> dict[str, Column]:
    """Return cast expressions for the archive's two unvalidated string columns. Invalid values become null."""
    return {"id": to_uuid("id"), POLL_TIME: parse_poll_time(POLL_TIME)}


def compute_changes(
    desired: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes that turn `stored` into `desired`. Both must have a unique, non-null `key`.

    Each change has an `action` and the desired row (or the stored row for a delete). Updates also list the
    columns that differ in `changed_columns`, sorted by name. Comparisons are null-safe.
    """
    value_columns = [column for column in stored.columns if column not in key]
    new = conform_to_schema(desired, stored.schema).select(
        *key, F.struct(*value_columns).alias("new")
    )
    old = stored.select(*key, F.struct(*value_columns).alias("old"))
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.expr(f"if(new.{name} <=> old.{name}, NULL, '{name}')")
        for name in sorted(value_columns)
    ]
    return (
        new.join(old, list(key), "full")
        .filter(~F.equal_null("new", "old"))
        .select(
            *key,
            F.coalesce("new", "old").alias("row"),
            action.alias("action"),
            F.when(action == "update", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
        .select(*key, "row.*", "action", "changed_columns")
    )
