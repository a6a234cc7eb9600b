"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import json
import uuid
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import INVALID_IDS, INVALID_POLL_TIMES, NON_OBJECT_PAYLOADS
from tests.builders import timestamp_at, make_uuid
from tests.compare import to_sorted_rows
from zonewatt.functions import times
from zonewatt.functions.json_text import (
    MEMBERS_SCHEMA,
    is_json_object,
    json_kind,
    mark_strings,
    parse_object,
    set_fields,
    unmark_string,
)
from zonewatt.functions.power import exceeds_tolerance
from zonewatt.functions.text import derived_uuid, fold_code, is_filled, to_int, to_uuid

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text() | st.just("id"), inner, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.dictionaries(
    st.text() | st.sampled_from(["id", "ID", "zoneid"]), JSON_VALUES, max_size=5
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in to_sorted_rows(
            df.select("position", function(F.col("value")).alias("result"))
        )
    ]


def test_is_filled_rejects_null_empty_and_space_only_strings(spark):
    assert apply_column_function(spark, is_filled, [None, "", "  ", "\t", " a"]) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_fold_code_lowercases_ascii_only(spark):
    assert apply_column_function(spark, fold_code, [" Ab-Ö "]) == ["ab-Ö"]


def test_to_uuid_lowercases_valid_ids_and_returns_null_otherwise(spark):
    assert apply_column_function(
        spark, to_uuid, [make_uuid(10).upper(), *INVALID_IDS]
    ) == [make_uuid(10)] + [None] * len(INVALID_IDS)


def test_derived_uuids_are_well_formed_and_deterministic(spark):
    first, second, repeated = apply_column_function(
        spark, derived_uuid, ["1", "2", "1"]
    )
    assert first == repeated != second
    assert str(uuid.UUID(first)) == first and uuid.UUID(first).version == 8


def test_to_int_requires_ascii_digits_in_int32_range(spark):
    texts = ["007", "-2147483648", "2147483648", "+1", " 1", "1\n", "1.0", "٣", ""]
    assert apply_column_function(spark, to_int, texts) == [7, -(2**31)] + [None] * 7


def test_parse_poll_time_requires_exact_format_and_valid_timestamp(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    parsed = apply_column_function(
        spark,
        times.parse_poll_time,
        ["2024-03-10 02:30:00", "0000-01-01 00:00:00", *INVALID_POLL_TIMES],
    )
    assert parsed == [dst_gap_time] + [None] * (len(INVALID_POLL_TIMES) + 1)


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert apply_column_function(
        spark, times.format_poll_time, timestamps, "timestamp"
    ) == ["2024-03-10 02:30:05", "1969-12-31 23:59:59"]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert apply_column_function(spark, times.hour_of_day, timestamps, "timestamp") == [
        2,
        23,
    ]
    assert apply_column_function(
        spark, times.is_weekend, [timestamp_at(seconds=-1), timestamp_at()], "timestamp"
    ) == [True, False]


def test_difference_must_exceed_absolute_and_relative_tolerances(spark):
    def check_tolerance(pair):
        return exceeds_tolerance(pair[0], pair[1], mw=10, percent=1)

    pairs = [[10, 0], [-11, 0], [11, -1100], [11, 1099], [-(2**31), -(2**31)]]
    assert apply_column_function(spark, check_tolerance, pairs, "array<int>") == [
        False,
        True,
        False,
        True,
        True,
    ]


def test_is_json_object_requires_single_well_formed_object(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        '{},"b":{}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    assert not any(
        apply_column_function(spark, is_json_object, malformed + NON_OBJECT_PAYLOADS)
    )
    assert all(
        apply_column_function(
            spark, is_json_object, ["{}", ' \n{"fault": "x", "closed": false}\t']
        )
    )


def test_rejects_json_injection_that_closes_wrapper_document(spark):
    injections = [
        '{"a":1}],"x":[1',
        '{"a":1}],"closed":true} junk',
        '],"items":[{"a":1}',
        '{"a":1} ]\n,"x":[',
    ]
    assert apply_column_function(
        spark, is_json_object, [*injections, '{"a":[{"b":"}]"}]}']
    ) == [False] * 4 + [True]
    injections_df = spark.createDataFrame(
        [(text,) for text in injections], "text string"
    )
    assert (
        to_sorted_rows(
            injections_df.select(parse_object(F.col("text"), MEMBERS_SCHEMA)), "parsed"
        )
        == [(None,)] * 4
    )


def parse_first_member(text):
    return F.map_entries(F.from_json(mark_strings(text), MEMBERS_SCHEMA))[0]


def test_json_kind_infers_type_from_literal_syntax(spark):
    expected_types = {
        "1": "int",
        "1.0": "number",
        "1e2": "number",
        "2147483648": "number",
        '"1"': "string",
    }
    expected_types |= {"null": "null", "true": "boolean", "[]": "array", "{}": "object"}
    expected_types |= {'""': "string", '"{}"': "string", "1e400": "number"}
    texts = [f'{{"name": {value}}}' for value in expected_types]
    assert apply_column_function(
        spark, lambda text: json_kind(parse_first_member(text)["value"]), texts
    ) == list(expected_types.values())


def test_mark_strings_preserves_escaped_keys(spark):
    keys = ["", " a", 'a" b', "a\\", '\\"', "\\u0022"]
    texts = [json.dumps({key: "x\\", "next": 1}) for key in keys]
    assert (
        apply_column_function(
            spark, lambda text: unmark_string(parse_first_member(text)["key"]), texts
        )
        == keys
    )


def stamp(text):
    return set_fields(text, {"id": F.lit('a"b'), "zoneid": F.lit(None).cast("string")})


def test_set_fields_preserves_other_members_verbatim(spark):
    updated = apply_column_function(
        spark, stamp, ['{"a": 1.10, "b": 1E400}\n', "{ }", '{"id": 5, "mw": 2.0}']
    )
    expected_suffix = '"id":"a\\"b","zoneid":null}'
    assert updated == [
        '{"a": 1.10, "b": 1E400,' + expected_suffix,
        "{" + expected_suffix,
        '{ "mw": 2.0,' + expected_suffix,
    ]


def test_replacing_field_preserves_other_numeric_literals(spark):
    other_members = (
        '"a":1e400,"b":[1e-400,{"id":1}],"c":12345678901234567.5,"d":"\\",]'
        + "x\\n" * 40_000
        + '"'
    )
    updated = apply_column_function(
        spark,
        stamp,
        [
            f'{{"id":{{"x":[1,2]}},{other_members}}}',
            f'{{{other_members},"\\u0069d":5,"zoneid":1}}',
        ],
    )
    assert updated == [f'{{{other_members},"id":"a\\"b","zoneid":null}}'] * 2


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_OBJECTS, min_size=20, max_size=40))
def test_set_fields_preserves_other_values_and_types(spark, objects):
    updated = apply_column_function(
        spark, stamp, [json.dumps(fields) for fields in objects]
    )
    expected = [fields | {"id": 'a"b', "zoneid": None} for fields in objects]
    assert json.dumps(
        [json.loads(text) for text in updated], sort_keys=True
    ) == json.dumps(expected, sort_keys=True)
