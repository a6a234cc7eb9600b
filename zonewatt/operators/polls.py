"""Build API requests from registry entries, and enrich the responses with poll metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.json_text import is_json_object, set_fields
from zonewatt.functions.text import to_int
from zonewatt.functions.times import format_poll_time
from zonewatt.operators.skew import join_lookup
from zonewatt.schemas import POLL_TIME_FIELD, TOKEN_NAME


def registry_zone() -> Column:
    """Return the zone code of a registry entry."""
    return F.col("headers.zone")


def registry_zone_id() -> Column:
    """Return the id of a registry entry as an integer, or null unless it is one to nine digits."""
    return to_int(F.col("id"), "[0-9]{1,9}")


def registry_token() -> Column:
    """Return the API token of a registry entry."""
    return F.col("params")[TOKEN_NAME]


def build_poll_requests(registry: DataFrame) -> DataFrame:
    """Build one request (`zone`, `zoneid`, `token`) per registry entry with a non-null zone, keeping duplicates."""
    return registry.filter(registry_zone().isNotNull()).select(
        registry_zone().alias("zone"),
        F.col("id").alias("zoneid"),
        registry_token().alias("token"),
    )


def get_registered_ids(registry: DataFrame) -> DataFrame:
    """Return each `zone` in the registry with its minimum id as `registered_id`."""
    return registry.groupBy(registry_zone().alias("zone")).agg(
        F.min(registry_zone_id()).alias("registered_id")
    )


def with_registered_id(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the `registered_id` of each row's zone, or null if it has none."""
    return join_lookup(df, get_registered_ids(registry), ["zone"]).select(
        *df.columns, "registered_id"
    )


def is_success() -> Column:
    """Check whether the response has a 2xx status. Evaluates to null if there was no response."""
    return F.col("http_status").between(200, 299)


def call_failure_reason() -> Column:
    """Return the reason an API response cannot be published, or null if it is valid."""
    return (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~is_success(), "http_error")
        .when(~is_json_object(F.col("body")), "not_object")
    )


def enrich_message(message_id: Column, zoneid: Column) -> Column:
    """Set the poll time, `message_id` and `zoneid` in the response `body`, preserving all other fields."""
    metadata = {
        POLL_TIME_FIELD: format_poll_time("fetched_at"),
        "id": message_id,
        "zoneid": zoneid.cast("string"),
    }
    return set_fields(F.col("body"), metadata)
