"""Resolve a crawl's "not modified" revisit records to their original content.

When a crawler refetches a page and gets status 304, it stores only the headers. The content comes from the latest
earlier full response for the same URL, provided the validators match (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.warc import canonicalise_url
from zonewatt.operators.series import forward_fill
from zonewatt.operators.skew import join_lookup
from zonewatt.workspace import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_STATUSES = (200, 203)
# Headers a 304 may update. Payload and connection headers keep their values from the full response.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, updatable_headers: Collection[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified record in `records`, which must have the `warc.parse_records` schema.

    Each row has the revisit's `record_id`, canonical `url` and `captured_at`, the `original_id` and `original_at` of
    the latest full response strictly before it, and an `outcome`:

    - `resolved`: the ETags match under weak comparison or, if either ETag is missing, the Last-Modified values match;
    - `unverified`: the two records have no validator type in common, so the response is accepted unchecked;
    - `mismatch`: the validators differ, so the crawl missed the version the revisit refers to;
    - `no_response`, or `bad_record` if the URL or timestamp is null or unparseable.

    Resolved and unverified rows also get the response's `status`, full `payload` and `headers`, with the revisit's
    `updatable_headers` taking precedence. Timestamp ties between responses are broken by the highest id. Duplicate
    revisits each produce a row, while duplicate responses have no effect. Other columns are ignored, and empty input
    returns an empty DataFrame.

    The as-of join excludes payloads and buckets each URL's history by minute to avoid skew from heavily crawled URLs.
    """
    record_type = F.col("record_type")
    status = F.col("status")
    is_full = (
        (record_type == "response")
        & status.isin(*FULL_STATUSES)
        & ~F.coalesce("truncated", F.lit(False))
    )
    is_revisit = (record_type.isin("response", "revisit") & (status == 304)) | (
        (record_type == "revisit") & F.col("profile").endswith(NOT_MODIFIED_PROFILE)
    )
    captures = records.select(
        F.monotonically_increasing_id().alias("row"),
        F.when(is_full, True).when(is_revisit, False).alias("is_full"),
        canonicalise_url(F.col("target_uri")).alias("url"),
        F.regexp_replace(_get_header_value("etag"), "^W/", "").alias("etag"),
        _get_header_value("last-modified").alias("modified"),
        *("record_id", "captured_at", "status", "headers", "payload"),
    )
    captures = materialize(captures.filter(F.isnotnull("is_full")), "captures")

    def validator_matches(validator: str) -> Column:
        return F.col(validator) == F.col(f"known.value.{validator}")

    is_match = F.coalesce(validator_matches("etag"), validator_matches("modified"))
    outcome = (
        F.when(F.isnull("url") | F.isnull("captured_at"), "bad_record")
        .when(F.isnull("known"), "no_response")
        .when(F.isnull(is_match), "unverified")
        .when(is_match, "resolved")
        .otherwise("mismatch")
    )
    # Give revisits without content unique, non-matching join keys to avoid null-key skew.
    join_key = F.when(
        outcome.isin("resolved", "unverified"), F.col("known.value.row")
    ).otherwise(-1 - F.col("row"))
    full_responses = captures.filter("is_full").selectExpr(
        "row AS source", "status", "headers AS stored", "payload"
    )
    return (
        _with_latest_response(captures)
        .withColumns({"outcome": outcome, "source": join_key})
        .join(full_responses, "source", "left")
        .select(
            *("record_id", "url", "captured_at", "outcome"),
            F.col("known.value.record_id").alias("original_id"),
            F.col("known.time").alias("original_at"),
            "status",
            _merged(F.col("stored"), F.col("headers"), updatable_headers).alias(
                "headers"
            ),
            "payload",
        )
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return the revisits with `known`, the URL's latest full response as of one microsecond earlier."""
    as_of_time = F.timestamp_micros(
        F.unix_micros("captured_at") - (~F.col("is_full")).cast("int")
    )
    events = captures.withColumn("at", as_of_time).drop("status", "payload")
    response = F.when(
        F.col("is_full"), F.struct("record_id", "etag", "modified", "row")
    )
    history = forward_fill(events.dropna(subset=["url", "at"]), "url", "at", response)
    return join_lookup(events.filter(~F.col("is_full")), history, ["url", "at"])


def _get_header_value(name: str) -> Column:
    return F.get(
        F.filter("headers", lambda header: _normalise_header_name(header) == name), 0
    )["value"]


def _normalise_header_name(header: Column) -> Column:
    return F.coalesce(F.lower(header["name"]), F.lit(""))


def _merged(
    stored: Column, revisit_headers: Column, updatable_headers: Collection[str]
) -> Column:
    allowed_names = [name.lower() for name in updatable_headers]
    updates = F.filter(
        F.coalesce(revisit_headers, F.array()),
        lambda header: _normalise_header_name(header).isin(allowed_names),
    )
    return F.concat(
        F.filter(
            stored,
            lambda old: ~F.exists(
                updates,
                lambda new: _normalise_header_name(new) == _normalise_header_name(old),
            ),
        ),
        updates,
    )
