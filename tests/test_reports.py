"""Example-based tests for the reports, each covering an edge case of a business rule."""

from datetime import date

import pytest

from tests.awkward import INT_MAX
from tests.builders import (
    answer,
    timestamp_at,
    make_api_call,
    make_registry_entry,
    make_df,
    make_message,
    make_reading,
    record,
    make_uuid,
)
from tests.compare import to_sorted_rows
from zonewatt.operators.messages import get_valid_messages
from zonewatt.reports import borders, dashboard, delivery, fuels, load, polling, quality
from zonewatt.schemas import (
    ARCHIVE_SCHEMA,
    CALL_SCHEMA,
    LIVE_SCHEMA,
    RECORD_SCHEMA,
    REGISTRY_SCHEMA,
)


@pytest.fixture
def loads(spark):
    """Return a factory that builds a single zone's readings from (hour, consumption in MW) pairs."""

    def build(*points):
        rows = [
            make_reading(i, time=timestamp_at(hour), consumption_total=mw)
            for i, (hour, mw) in enumerate(points)
        ]
        return make_df(spark, rows, LIVE_SCHEMA)

    return build


@pytest.fixture
def published(spark):
    """Return a factory that builds a DataFrame of valid messages, with offsets in argument order."""
    return lambda *messages: get_valid_messages(
        make_df(spark, map(record, range(len(messages)), messages), RECORD_SCHEMA)
    )


def test_daily_energy_splits_at_midnight_and_caps_reading_duration_at_two_hours(loads):
    energy_df = load.compute_daily_energy(
        loads((23, 999), (23, 10), (23.5, 100), (30, 7))
    )
    actual = to_sorted_rows(energy_df, "energy_day", "covered_hours", "consumption_mwh")
    assert actual == [(date(2024, 3, 4), 1, 55), (date(2024, 3, 5), 1.5, 150)]


def test_frequent_polling_does_not_inflate_daily_energy(loads):
    energy_df = load.compute_daily_energy(
        loads(*((minute / 60, 100) for minute in range(61)))
    )
    assert to_sorted_rows(energy_df, "consumption_mwh") == [(100,)]


def test_resampling_forward_fills_up_to_six_hours(loads):
    series = to_sorted_rows(
        load.resample_hourly(loads((0.2, 1), (0.9, 2), (8, 3))),
        "hour_start",
        "status",
        "consumption_total",
    )
    filled_rows = [(timestamp_at(hour), "carried", 2) for hour in range(1, 7)]
    assert series == [
        (timestamp_at(0), "observed", 2),
        *filled_rows,
        (timestamp_at(7), "missing", None),
        (timestamp_at(8), "observed", 3),
    ]


def test_peak_ties_resolve_to_earliest_hour_and_base_load_excludes_zero(loads):
    peaks_df = load.compute_daily_peak_load(loads((1, 0), (2, 50), (3, 200), (4, 200)))
    assert to_sorted_rows(
        peaks_df, "n_hours", "peak_hour", "base_mw", "load_factor"
    ) == [(3, timestamp_at(3), 50, 0.75)]


def test_load_duration_curve_does_not_interpolate(loads):
    curve_df = load.compute_load_duration_curve(
        loads((0, 10), (1, 30), (2, 20), (3, 30)), step_pct=25
    )
    assert to_sorted_rows(curve_df, "pct_of_hours", "load_mw") == [
        (0, 30),
        (25, 30),
        (50, 30),
        (75, 20),
        (100, 10),
    ]


def test_ramps_do_not_span_missing_hours(loads):
    ramps_df = load.rank_residual_load_ramps(
        loads((0, 10), (1, 15), (3, 900), (4, 900), (5, 893))
    )
    assert to_sorted_rows(ramps_df, "direction", "hour_start", "ramp_mw") == [
        ("down", timestamp_at(5), -7),
        ("up", timestamp_at(1), 5),
    ]


def test_week_over_week_compares_only_hours_present_in_both_weeks(loads):
    comparison_df = load.compare_week_over_week(
        loads((0, 100), (1, 999), (168, 110), (170, 999))
    )
    assert to_sorted_rows(comparison_df, "n_hours", "change_pct") == [(1, 10)]


def test_poll_gap_must_exceed_two_hours(loads):
    gaps_df = polling.find_poll_gaps(loads((0, 1), (2, 1), (4.5, 1)))
    assert to_sorted_rows(gaps_df) == [("AA", timestamp_at(2), timestamp_at(4.5), 9000)]


def test_downsampling_picks_earliest_of_tied_extremes(loads):
    points_df = dashboard.downsample_for_charts(
        loads((0, 5), (1, 9), (2, -INT_MAX - 1), (3, 9))
    )
    expected_indices = {"first": 0, "high": 1, "last": 3, "low": 2}
    assert to_sorted_rows(points_df, "point_kind", "id") == [
        (kind, make_uuid(i)) for kind, i in expected_indices.items()
    ]


def test_clean_share_handles_int32_overflow_and_zero_total(spark):
    rows = [
        make_reading(1, cons_wind=INT_MAX, cons_nuclear=INT_MAX),
        make_reading(2, cons_wind=5, cons_coal=-5),
    ]
    shares_df = fuels.clean_share(make_df(spark, rows, LIVE_SCHEMA))
    assert to_sorted_rows(shares_df, "renewable_pct", "fossil_free_pct") == [
        (None, None),
        (50, 100),
    ]


def test_previous_rank_can_be_outside_top_n(spark):
    wind_by_zone_day = {
        ("A", 0): 9,
        ("B", 0): 9,
        ("C", 0): 1,
        ("C", 1): 9,
        ("A", 1): 1,
        ("D", 2): 1,
    }
    rows = [
        make_reading(0, zone, timestamp_at(days=day), cons_wind=mw, cons_coal=1)
        for (zone, day), mw in wind_by_zone_day.items()
    ]
    ranking = to_sorted_rows(
        fuels.rank_zones_by_renewables(make_df(spark, rows, LIVE_SCHEMA), places=1)
    )
    assert [(zone, previous_rank) for _, _, zone, _, previous_rank in ranking] == [
        ("A", None),
        ("C", 3),
        ("D", None),
    ]


def test_registry_validation_reports_only_first_error_per_entry(spark):
    entries = [
        make_registry_entry("1", "AA"),
        make_registry_entry("2", " aa"),
        make_registry_entry("x", "BB", None),
        make_registry_entry("3", "CC", ""),
        make_registry_entry("03", "DD"),
    ]
    validated_df = polling.validate_registry(
        make_df(spark, entries, REGISTRY_SCHEMA), make_df(spark, [], CALL_SCHEMA)
    )
    assert dict(to_sorted_rows(validated_df, "entry_id", "problem")) == {
        "1": "repeated_zone",
        "2": "repeated_zone",
        "x": "bad_id",
        "3": "missing_token",
        "03": "repeated_id",
    }


def test_fallback_can_have_same_timestamp_or_be_days_old(spark):
    calls = [
        make_api_call(1, "AA", None, 500, timestamp_at(-1)),
        make_api_call(2, "AA", {"error": "quota"}),
        make_api_call(3, "AA", answer()),
    ]
    calls += [
        make_api_call(4, "AA", answer()),
        make_api_call(
            5,
            "AA",
            answer(powerConsumptionTotal=1.5),
            time=timestamp_at(48, seconds=0.25),
        ),
    ]
    fallbacks_df = polling.find_failed_poll_fallbacks(
        make_df(spark, calls, CALL_SCHEMA)
    )
    actual = to_sorted_rows(
        fallbacks_df, "request_id", "fallback_request_id", "stale_seconds"
    )
    assert actual == [(1, None, None), (2, 4, 0), (5, 4, 172_800.25)]


def test_audit_detects_offset_gaps_across_buckets_and_replays_across_partitions(spark):
    records = [
        record(offset, f"value {offset}", timestamp_at(1)) for offset in (0, 3, 2**33)
    ] + [record(9, "value 3", timestamp_at(0), 1)]
    audit_df = delivery.audit_delivery(make_df(spark, records, RECORD_SCHEMA))
    actual = to_sorted_rows(
        audit_df, "msg_partition", "n_missing", "longest_hole", "n_replays"
    )
    assert actual == [(0, 2**33 - 2, 2**33 - 4, 1), (1, 0, 0, 0)]


def test_reverting_to_earlier_values_creates_new_version(published):
    totals = [(0, 100), (0, 100), (10, 120), (10, 100), (20, 100)]
    messages_df = published(
        *(
            make_message(
                minute, time=timestamp_at(minutes=minute), powerConsumptionTotal=mw
            )
            for minute, mw in totals
        )
    )
    versions = to_sorted_rows(
        quality.revision_history(messages_df),
        "version_no",
        "valid_to",
        "n_messages",
        "consumption_total",
    )
    assert versions == [
        (1, timestamp_at(minutes=10), 2, 100),
        (2, timestamp_at(minutes=10), 1, 120),
        (3, None, 2, 100),
    ]


def test_border_check_treats_zero_as_reported_and_null_as_missing(published):
    flows = [(100, 105), (200, 211), (0, None), (None, 0)]
    export_messages = [
        make_message(0, "AA", timestamp_at(hour), powerExportBreakdown={"BB": mw})
        for hour, (mw, _) in enumerate(flows)
    ]
    import_messages = [
        make_message(0, "BB", timestamp_at(hour), powerImportBreakdown={"AA": mw})
        for hour, (_, mw) in enumerate(flows)
    ]
    mirror_df = borders.check_border_mirror(
        published(*export_messages, *import_messages)
    )
    assert to_sorted_rows(mirror_df) == [
        ("AA", "BB", date(2024, 3, 4), 2, 1, 1, 300, 316, 1)
    ]


def test_wind_correlation_includes_one_sided_borders_and_is_null_for_constant_wind(
    published,
):
    zones = {"hub": ({}, 1), "opposite": ({"hub": 0}, -2), "becalmed": ({"hub": 5}, 0)}
    messages = [
        make_message(
            0,
            zone,
            timestamp_at(hour),
            powerImportBreakdown=imports,
            powerProductionBreakdown={"wind": 50 + slope * hour},
        )
        for zone, (imports, slope) in zones.items()
        for hour in range(12)
    ]
    correlations = to_sorted_rows(borders.wind_correlation(published(*messages)))
    assert correlations == [
        ("becalmed", "hub", 12, None),
        ("hub", "opposite", 12, pytest.approx(-1)),
    ]


def make_readings_df(spark, *rows):
    return make_df(
        spark, [make_reading(i, **row) for i, row in enumerate(rows)], LIVE_SCHEMA
    )


def test_production_cube_counts_each_hour_once_per_subtotal(spark):
    rows = [
        {"time": timestamp_at(0.5), "prod_wind": 10, "prod_coal": -3},
        {"zone": "BB", "time": timestamp_at(24), "prod_gas": 5},
    ]
    cube_df = fuels.build_production_cube(
        make_readings_df(spark, {"prod_wind": 999}, *rows)
    )
    cells = {row[:3]: row[3:] for row in to_sorted_rows(cube_df)}
    assert (
        len(cells) == 7 * 5
        and cells[None, None, None] == (12, 2)
        and cells[None, None, "fossil"] == (2, 2)
    )
    assert (cells["AA", date(2024, 3, 4), "nuclear"], cells["AA", None, None]) == (
        (0, 1),
        (7, 1),
    )


def test_low_wind_solar_period_requires_three_consecutive_hours_strictly_below_half_of_mean(
    spark,
):
    wind_by_hour = {23: 0, 24: 4, 25: 2, 26: 5, 27: 0, 28: 0, 30: 0, 31: 69}
    readings_df = make_readings_df(
        spark,
        *(
            {"time": timestamp_at(hour), "prod_wind": mw, "prod_gas": 6}
            for hour, mw in wind_by_hour.items()
        ),
    )
    assert to_sorted_rows(fuels.find_low_wind_solar_periods(readings_df)) == [
        ("AA", timestamp_at(23), 3, 2, 6)
    ]


def test_carbon_footprint_ignores_negative_values_and_has_null_intensity_for_zero_energy(
    spark,
):
    readings_df = make_readings_df(
        spark,
        {"cons_coal": 9},
        {"cons_coal": 1, "cons_oil": -5},
        {"time": timestamp_at(1), "cons_wind": 3},
    )
    assert to_sorted_rows(fuels.compute_carbon_footprint(readings_df)) == [
        ("AA", date(2024, 3, 4), 2, 853, 0, 213.25, None)
    ]
    with pytest.raises(ValueError, match="One emission factor"):
        fuels.compute_carbon_footprint(readings_df, {"coal": 1})


def test_zone_is_fresh_up_to_one_hour_inclusive(spark):
    readings_df = make_readings_df(
        spark,
        {"time": timestamp_at(2)},
        {"zone": "BB", "time": timestamp_at(1)},
        {"zone": "CC", "time": timestamp_at(1, seconds=-1)},
    )
    registry_df = make_df(
        spark,
        [
            make_registry_entry("1", "AA"),
            make_registry_entry("2", "AA"),
            make_registry_entry("3", "DD"),
            make_registry_entry("4", " "),
        ],
        REGISTRY_SCHEMA,
    )
    assert to_sorted_rows(dashboard.zone_freshness(readings_df, registry_df)) == [
        ("AA", True, 1, timestamp_at(2), 0, "fresh"),
        ("BB", False, 1, timestamp_at(1), 3600, "fresh"),
        ("CC", False, 1, timestamp_at(1, seconds=-1), 3601, "stale"),
        ("DD", True, 0, None, None, "never_seen"),
    ]


def test_balance_check_fails_only_above_ten_mw_and_one_percent(spark):
    def make_row_with_imports(mw, import_mw):
        totals = dict.fromkeys(
            ("cons_gas", "prod_gas", "consumption_total", "production_total"), mw
        )
        return totals | {"import_total": import_mw}

    rows = [
        make_row_with_imports(100, 10),
        make_row_with_imports(100, 11),
        make_row_with_imports(2000, 20),
    ]
    rows.append({"production_total": INT_MAX, "import_total": 1})
    imbalances = to_sorted_rows(
        quality.find_unbalanced_readings(make_readings_df(spark, *rows)),
        "id",
        "balance_gap",
        "production_gap",
        "n_failed",
    )
    assert imbalances == [(make_uuid(1), 11, 0, 1), (make_uuid(3), 2**31, INT_MAX, 2)]


def test_reported_share_check_tolerates_one_percentage_point(published):
    messages = [
        make_message(n, time=timestamp_at(n), renewablePercentage=percent)
        for n, percent in enumerate([51, 48, None])
    ]
    no_consumption_message = make_message(
        9, time=timestamp_at(9), powerConsumptionBreakdown={}, fossilFreePercentage=1
    )
    assert to_sorted_rows(
        quality.check_reported_shares(published(*messages, no_consumption_message))
    ) == [("AA", "renewable", 2, 49.5, 50, 1)]


def test_latest_estimate_is_compared_with_measurement_regardless_of_arrival_order(
    published,
):
    def make_poll_message(index, hour, is_estimated, mw):
        return make_message(
            index,
            time=timestamp_at(hour, minutes=index),
            isEstimated=is_estimated,
            powerConsumptionTotal=mw,
        )

    polls = [
        (0, True, 1),
        (0, True, 110),
        (0, False, 100),
        (1, False, 100),
        (1, True, 70),
        (1, None, 5),
        (2, True, 9),
    ]
    errors_df = quality.estimate_error(
        published(*(make_poll_message(i, *poll) for i, poll in enumerate(polls)))
    )
    assert to_sorted_rows(errors_df) == [("AA", None, 2, -10, 20, 30)]


def test_fuel_completeness_distinguishes_missing_null_and_zero(published):
    breakdowns = [
        None,
        {"Wind": 1},
        {"wind": None},
        {"wind": 0},
        {"wind": -1},
        {"wind": 1},
    ]
    counts_df = quality.compute_fuel_completeness(
        published(
            *(
                make_message(0, powerProductionBreakdown=breakdown)
                for breakdown in breakdowns
            )
        )
    )
    assert len(to_sorted_rows(counts_df)) == 20 and (
        "AA",
        "production",
        "wind",
        2,
        1,
        1,
        1,
        1,
    ) in to_sorted_rows(counts_df)


def test_reconciliation_counts_each_id_once_on_its_earliest_day(spark, published):
    archive_rows = [
        make_reading(0, time="2024-03-03 23:59:59", id=make_uuid(0).upper()),
        make_reading(7, time="soon"),
        {"id": "17"},
    ]
    store_dfs = (
        published(make_message(0), make_message(0)),
        make_df(spark, archive_rows, ARCHIVE_SCHEMA),
        make_readings_df(spark, {}, {}),
    )
    assert to_sorted_rows(
        delivery.reconcile_store_ids(*store_dfs, make_readings_df(spark))
    ) == [
        (None, False, True, False, False, 1),
        (date(2024, 3, 3), True, True, True, False, 1),
        (date(2024, 3, 4), False, False, True, False, 1),
    ]


def test_api_call_is_classified_by_first_matching_outcome(spark):
    failed_responses = {
        "no_answer": (answer(), None),
        "auth_error": ("<p>", 403),
        "rate_limited": (answer(), 429),
    }
    failed_responses |= {
        "http_error": (answer(), 300),
        "not_object": ("[]", 200),
        "no_zone": (answer(" "), 200),
    }
    responses = [*failed_responses.values(), (answer("BB"), 299), (answer(), 200)]
    calls_df = make_df(
        spark,
        [
            make_api_call(n, "AA", body, status, timestamp_at(n))
            for n, (body, status) in enumerate(responses)
        ],
        CALL_SCHEMA,
    )
    expected = [
        (outcome, 1, 1 / 8, timestamp_at(n))
        for n, outcome in enumerate(failed_responses)
    ] + [("ok", 2, 1 / 4, timestamp_at(7))]
    assert to_sorted_rows(
        polling.poll_outcomes(calls_df), "outcome", "n_calls", "share", "last_at"
    ) == sorted(expected)
