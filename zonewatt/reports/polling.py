"""Polling health reports: registry errors, failed calls, outages and stale feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.functions.json_text import parse_object
from zonewatt.functions.text import fold_code, is_filled
from zonewatt.functions.times import (
    HOUR,
    period_number,
    seconds_between,
    utc_day,
    whole_seconds_between,
)
from zonewatt.operators.polls import (
    registry_zone_id,
    registry_token,
    registry_zone,
    is_success,
)
from zonewatt.operators.series import forward_fill, merge_runs, to_single_row_runs
from zonewatt.operators.skew import join_lookup
from zonewatt.schemas import (
    MEASURES,
    MESSAGE_SCHEMA,
    POLL_TIME,
    READING_ORDER,
    select_fields,
)
from zonewatt.workspace import materialize


def validate_registry(registry: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each registry entry with its zone's call count and first failed check (`problem`), omitting the token.

    A missing zone, numeric id or token would make the poll fail. A duplicate zone (ignoring case and padding) or
    duplicate id would cause duplicate polls.
    """
    entries = registry.select(
        F.col("id").alias("entry_id"),
        registry_zone_id().alias("zoneid"),
        registry_zone().alias("zone"),
        fold_code(registry_zone()).alias("folded_zone"),
        (F.zeroifnull(F.length(registry_token())) > 0).alias("has_token"),
    )
    entries_with_counts = entries
    for df, key, count_col in (
        (calls, "zone", "n_requests"),
        (entries, "folded_zone", "n_same_zone"),
        (entries, "zoneid", "n_same_id"),
    ):
        entries_with_counts = join_lookup(
            entries_with_counts,
            df.groupBy(key).agg(F.count("*").alias(count_col)),
            [key],
        )
    validation_error = (
        F.when(~is_filled("zone"), "missing_zone")
        .when(F.isnull("zoneid"), "bad_id")
        .when(~F.col("has_token"), "missing_token")
        .when(F.col("n_same_zone") > 1, "repeated_zone")
        .when(F.col("n_same_id") > 1, "repeated_id")
    )
    return entries_with_counts.select(
        "entry_id",
        "zoneid",
        "zone",
        F.zeroifnull("n_requests").alias("n_requests"),
        validation_error.alias("problem"),
    )


def poll_outcomes(calls: DataFrame) -> DataFrame:
    """Count calls by zone, day and outcome, with each outcome's share of the zone's daily calls.

    Outcomes distinguish failures that need different handling: expired tokens, rate limiting, service errors, and
    successful responses whose body is not a snapshot.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status.isin(401, 403), "auth_error")
        .when(status == 429, "rate_limited")
        .when(~is_success(), "http_error")
        .when(F.isnull("parsed"), "not_object")
        .when(~is_filled("parsed.zone"), "no_zone")
        .otherwise("ok")
    )
    share = F.col("n_calls") / F.sum("n_calls").over(
        Window.partitionBy("zone", "call_day")
    )
    return (
        calls.select(
            "*", parse_object(F.col("body"), select_fields(MESSAGE_SCHEMA, "zone"))
        )
        .groupBy(
            "zone", utc_day("fetched_at").alias("call_day"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("n_calls"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .select(
            "zone",
            "call_day",
            "outcome",
            "n_calls",
            share.alias("share"),
            "first_at",
            "last_at",
        )
    )


def find_failed_poll_fallbacks(calls: DataFrame) -> DataFrame:
    """For each call without a consumption total, return the zone's last known good value and its staleness.

    This is the value a dashboard would have kept showing. Successful calls at the same timestamp are eligible, and
    ties are broken by the highest request id.
    """
    responses = calls.select(
        "*",
        parse_object(
            F.col("body"), select_fields(MESSAGE_SCHEMA, "powerConsumptionTotal")
        ),
    )
    total = F.when(is_success(), F.col("parsed.powerConsumptionTotal")).alias("total")
    call_results = materialize(
        responses.select("request_id", "zone", "fetched_at", total), "judged_calls"
    )
    has_total = F.isnotnull("total")
    fallbacks = forward_fill(
        call_results,
        "zone",
        "fetched_at",
        F.when(has_total, F.struct("request_id", "total")),
    )
    return (
        call_results.filter(~has_total)
        .join(fallbacks, ["zone", "fetched_at"], "left")
        .select(
            "request_id",
            "zone",
            "fetched_at",
            F.col("known.value.request_id").alias("fallback_request_id"),
            F.col("known.value.total").alias("consumption_total"),
            seconds_between("known.time", "fetched_at").alias("stale_seconds"),
        )
    )


def find_poll_gaps(readings: DataFrame, threshold_seconds: int = 2 * HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a zone's consecutive readings.

    No such gap fits in a time bucket of that size, so each bucket is pre-aggregated to its min and max timestamps.
    """
    return (
        readings.groupBy(
            "zone", period_number(POLL_TIME, threshold_seconds).alias("block")
        )
        .agg(F.min(POLL_TIME).alias("gap_end"), F.max(POLL_TIME).alias("last_poll"))
        .withColumn(
            "gap_start",
            F.lag("last_poll").over(Window.partitionBy("zone").orderBy("block")),
        )
        .filter(seconds_between("gap_start", "gap_end") > threshold_seconds)
        .select(
            "zone",
            "gap_start",
            "gap_end",
            whole_seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
    )


def find_stale_feed_periods(readings: DataFrame, at_least: int = 2 * HOUR) -> DataFrame:
    """Find runs of a zone's readings in which all 24 measures are unchanged for `at_least` seconds or more.

    Only a digest of the measures is shuffled. Runs are merged by timestamp and id prefix, then by day. Only each
    day's two boundary runs and its few long runs reach the zone-level merge, regardless of the polling rate.
    """
    start = F.col("first")[POLL_TIME]
    end = F.col("last")[POLL_TIME]
    meets_min_duration = seconds_between(start, end) >= at_least
    digest = F.unhex(F.md5(F.array(*MEASURES).cast("string"))).alias("digest")
    runs = to_single_row_runs(
        readings, ["zone"], READING_ORDER, F.struct(digest, "consumption_total")
    )
    for block_keys in ([start, F.substring("first.id", 1, 2)], [utc_day(start)]):
        runs = merge_runs(runs, ["zone"], *block_keys).filter(
            F.col("at_edge") | meets_min_duration
        )
    return (
        merge_runs(runs, ["zone"])
        .filter(meets_min_duration)
        .select(
            "zone",
            F.col("first.id").alias("first_id"),
            start.alias("run_start"),
            end.alias("run_end"),
            F.col("n_rows").alias("n_readings"),
            "value.consumption_total",
        )
    )
