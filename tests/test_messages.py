"""Tests for message parsing, validation and flattening, one defect per case. Malformed messages are synthetic."""

import pytest

from tests.builders import (
    timestamp_at,
    make_df,
    make_message,
    format_poll_time,
    record,
    make_uuid,
)
from tests.compare import to_sorted_dicts, to_sorted_rows
from zonewatt.operators.messages import (
    validate_messages,
    flatten_records,
    flatten,
    parse_messages,
    get_valid_messages,
)
from zonewatt.operators.snapshots import dedupe_snapshots
from zonewatt.schemas import CONSUMPTION, MEASURES, POLL_TIME, RECORD_SCHEMA

DEFAULT_ROW = {"id": None, "zoneid": 0, "zone": None, POLL_TIME: None} | dict.fromkeys(
    MEASURES, 0
)
POLL_METADATA = {
    "id": make_uuid(1),
    "zoneid": 1,
    POLL_TIME: format_poll_time(timestamp_at()),
}
BASE_ROW = (
    DEFAULT_ROW
    | POLL_METADATA
    | {
        "zone": "AA",
        "cons_nuclear": 20,
        "cons_coal": 30,
        "cons_solar": 10,
        "cons_wind": 40,
    }
)
BASE_ROW |= {"prod_coal": 35, "prod_solar": 15, "prod_wind": 45}
BASE_ROW |= {
    "consumption_total": 100,
    "production_total": 95,
    "import_total": 8,
    "export_total": 3,
}
NO_CONSUMPTION = dict.fromkeys(CONSUMPTION.columns(), 0)


def message_without_field(name: str) -> dict:
    return {field: value for field, value in make_message(1).items() if field != name}


def message_with_consumption(**fuels) -> dict:
    return make_message(
        1,
        powerConsumptionBreakdown=make_message(1)["powerConsumptionBreakdown"] | fuels,
    )


CASES = {
    "plain": (make_message(1), BASE_ROW, "valid"),
    "unquoted zone id": (make_message(1, zoneid=1), BASE_ROW, "valid"),
    "unreadable zone id": (
        make_message(1, zoneid="tbd"),
        BASE_ROW | {"zoneid": 0},
        "valid",
    ),
    "extra fuel": (message_with_consumption(storage=7), BASE_ROW, "valid"),
    "long extra field": (make_message(1, note="x" * 100_000), BASE_ROW, "valid"),
    "null map": (
        make_message(1, powerConsumptionBreakdown=None),
        BASE_ROW | NO_CONSUMPTION,
        "valid",
    ),
    "negative": (
        message_with_consumption(hydro=-5),
        BASE_ROW | {"cons_hydro": -5},
        "valid",
    ),
    "fraction in a map": (
        message_with_consumption(storage=1.5),
        BASE_ROW | NO_CONSUMPTION,
        "type_mismatch",
    ),
    "object in a map": (
        message_with_consumption(coal={"zone": "ZZ"}),
        BASE_ROW | NO_CONSUMPTION,
        "type_mismatch",
    ),
    "oversized total": (
        make_message(1, powerImportTotal=3 * 10**9),
        BASE_ROW | {"import_total": 0},
        "type_mismatch",
    ),
    "quoted flag": (make_message(1, isEstimated="true"), BASE_ROW, "type_mismatch"),
    "error answer": (
        {
            "error": "no figures",
            "id": make_uuid(1),
            "zoneid": 1,
            "GetDataDateTime": format_poll_time(timestamp_at()),
        },
        DEFAULT_ROW | POLL_METADATA,
        "missing_zone",
    ),
    "no id": (message_without_field("id"), BASE_ROW | {"id": None}, "bad_id"),
    "name in the wrong case": (
        message_without_field("GetDataDateTime") | POLL_METADATA,
        BASE_ROW | {POLL_TIME: None},
        "bad_time",
    ),
    "unreadable time": (
        make_message(1, GetDataDateTime="soon"),
        BASE_ROW | {POLL_TIME: "soon"},
        "bad_time",
    ),
    "cut off": ('{"zone": "AA", "powerImportTotal": 8', DEFAULT_ROW, "unparseable"),
    "array": ('[{"zone": "AA"}]', DEFAULT_ROW, "unparseable"),
    "not text": (b"\x8b\xad", DEFAULT_ROW, "unparseable"),
    "empty": ("", DEFAULT_ROW, "unparseable"),
    "null": (None, DEFAULT_ROW, "unparseable"),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [
        record(offset, value) for offset, (value, _, _) in enumerate(CASES.values())
    ]
    records_df = make_df(spark, rows, RECORD_SCHEMA)
    flattened_rows = [
        {name: row[name] for name in DEFAULT_ROW}
        for row in to_sorted_dicts(flatten_records(records_df, "msg_offset"))
    ]
    statuses = [
        status
        for _, status in to_sorted_rows(
            validate_messages(records_df), "msg_offset", "verdict"
        )
    ]
    return dict(zip(CASES, zip(flattened_rows, statuses)))


@pytest.mark.parametrize("case", CASES)
def test_flattened_row_and_validation_status(outcomes, case):
    assert outcomes[case] == CASES[case][1:]


def test_strict_parsing_drops_quoted_zone_id_and_preserves_other_fields(spark):
    records_df = make_df(spark, [record(0, make_message(1, zoneid="4"))], RECORD_SCHEMA)
    assert to_sorted_dicts(flatten_records(records_df, strict_zoneid=True)) == [
        BASE_ROW | {"zoneid": 0}
    ]


def test_flatten_without_zero_fill_leaves_missing_measures_null(spark):
    records_df = make_df(
        spark, [record(0, message_with_consumption(oil=0))], RECORD_SCHEMA
    )
    assert to_sorted_rows(
        flatten(parse_messages(records_df)), "cons_oil", "cons_gas", "prod_nuclear"
    ) == [(0, None, None)]


def test_dedupe_snapshots_keeps_latest_poll_and_excludes_replays_from_count(spark):
    polls = [
        make_message(2, time=timestamp_at(minutes=30), powerConsumptionTotal=1),
        make_message(9, time=timestamp_at(minutes=10), powerConsumptionTotal=2),
        make_message(
            2,
            time=timestamp_at(minutes=30),
            powerConsumptionTotal=3,
            id=make_uuid(2).upper(),
        ),
        make_message(1, time=timestamp_at(minutes=30), powerConsumptionTotal=4),
        make_message(5, time=timestamp_at(minutes=50), datetime=None),
    ]
    records_df = make_df(
        spark,
        [record(offset, poll) for offset, poll in enumerate(polls)],
        RECORD_SCHEMA,
    )
    snapshots_df = dedupe_snapshots(get_valid_messages(records_df))
    assert to_sorted_rows(
        snapshots_df, "snapshot_time", "id", "consumption_total", "n_polls"
    ) == [(timestamp_at(), make_uuid(2), 3, 3)]
