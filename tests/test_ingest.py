"""Tests for polling and publishing, checked against a plain Python reference implementation."""

import io
import json
import re
import uuid
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    append_parquet_file,
    answer,
    timestamp_at,
    make_api_call,
    make_registry_entry,
    make_df,
    format_poll_time,
    make_reading,
)
from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.crashes import delete_last_commit
from zonewatt.deployment import ConfigurationError
from zonewatt.jobs.poll import poll_zones
from zonewatt.plans import ingest, steps
from zonewatt.schemas import CALL_SCHEMA, POLL_TIME, REGISTRY_SCHEMA, WAREHOUSE_SCHEMA
from zonewatt.sources.registry import mask_tokens, read_registry, write_registry
from zonewatt.sources.service import RecordedTransport
from zonewatt.sources.topic import FileTopic
from zonewatt.streaming.poller import start_polling, publish_responses
from zonewatt.streaming.run import StreamRun
from zonewatt.workspace import get_shared_folder


def table(data_dir, name):
    return to_sorted_dicts(pq.read_table(Path(data_dir, f"{name}.parquet")))


def parse_json_object(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def is_good(recorded):
    return (
        200 <= (recorded["http_status"] or 0) < 300
        and parse_json_object(recorded["body"]) is not None
    )


def read_registered_zones(data_dir):
    entries = [
        ((row["headers"] or {}).get("zone"), row["id"])
        for row in table(data_dir, "zone_registry")
    ]
    return [(zone, entry_id) for zone, entry_id in entries if zone is not None]


def lookup_zone_id(registered_zones, zone):
    ids = [
        int(raw_id)
        for zone_code, raw_id in registered_zones
        if zone_code == zone and re.fullmatch("[0-9]{1,9}", raw_id or "")
    ]
    return str(min(ids)) if ids else None


def assert_enriched(message_json, recorded, message_id, zoneid):
    poll_metadata = {
        "GetDataDateTime": format_poll_time(recorded["fetched_at"]),
        "id": message_id,
        "zoneid": zoneid,
    }
    expected = parse_json_object(recorded["body"]) | poll_metadata
    assert json.dumps(json.loads(message_json), sort_keys=True) == json.dumps(
        expected, sort_keys=True
    )
    assert len(json.loads(message_json, object_pairs_hook=list)) == len(expected)
    assert str(uuid.UUID(message_id)) == message_id


def test_poll_round_publishes_latest_response_per_registry_entry(spark, data_dir):
    calls = sorted(
        table(data_dir, "api_responses"),
        key=lambda row: (row["fetched_at"], row["request_id"]),
    )
    latest_by_zone = {row["zone"]: row for row in calls}
    polls = to_sorted_dicts(ingest.ingest_poll_round(spark, data_dir))
    assert sorted(repr((poll["zone"], poll["zoneid"])) for poll in polls) == sorted(
        map(repr, read_registered_zones(data_dir))
    )
    for poll in polls:
        recorded = latest_by_zone.get(poll["zone"])
        assert poll["request_id"] == (recorded and recorded["request_id"])
        assert poll["published"] == bool(recorded and is_good(recorded))
        if poll["published"]:
            assert_enriched(poll["message"], recorded, poll["id"], poll["zoneid"])
            assert poll[POLL_TIME] == format_poll_time(recorded["fetched_at"])
        else:
            assert poll["id"] is poll["message"] is poll[POLL_TIME] is None
    ids = [poll["id"] for poll in polls if poll["published"]]
    assert len(set(ids)) == len(ids) > 0


def test_stream_publishes_all_valid_responses(spark, data_dir):
    valid_calls = {
        row["request_id"]: row
        for row in table(data_dir, "api_responses")
        if is_good(row)
    }
    registered_zones = read_registered_zones(data_dir)
    published = to_sorted_dicts(ingest.ingest_continuous(spark, data_dir))
    assert [row["request_id"] for row in published] == sorted(valid_calls)
    assert len({row["id"] for row in published}) == len(valid_calls)
    for row in published:
        recorded = valid_calls[row["request_id"]]
        assert (row["zone"], row["zoneid"]) == (
            recorded["zone"],
            lookup_zone_id(registered_zones, recorded["zone"]),
        )
        assert row["field_count"] == len(json.loads(row["message"]))
        assert_enriched(row["message"], recorded, row["id"], row["zoneid"])


def test_json_parse_and_enrich_steps_match_python_reference(spark, awkward_dir):
    calls = {row["request_id"]: row for row in table(awkward_dir, "api_responses")}
    registered_zones = read_registered_zones(awkward_dir)
    enriched_rows = to_sorted_dicts(steps.json_add_fields(spark, awkward_dir))
    assert len(enriched_rows) == sum(map(is_good, calls.values()))
    for row in enriched_rows:
        message_id = json.loads(row["message"])["id"]
        assert_enriched(
            row["message"],
            calls[row["request_id"]],
            message_id,
            lookup_zone_id(registered_zones, row["zone"]),
        )
    expected_datetimes = [
        (request_id, (parse_json_object(row["body"]) or {}).get("datetime"))
        for request_id, row in calls.items()
    ]
    assert (
        to_sorted_rows(steps.json_parse(spark, awkward_dir), "request_id", "datetime")
        == expected_datetimes
    )


def test_failed_polls_are_reported_without_blocking_other_zones(
    spark, tmp_path, caplog
):
    zones = ["AA", "denied", "html", "silent", "unknown"]
    calls = [
        make_api_call(1, "AA", answer()),
        make_api_call(2, "denied", {}, 401),
        make_api_call(3, "html", "<p>"),
        make_api_call(4, "silent", None, None),
    ]
    registry_df = make_df(
        spark, [make_registry_entry("1", zone) for zone in zones], REGISTRY_SCHEMA
    )
    topic = FileTopic(spark, str(tmp_path))
    polls_df = poll_zones(
        registry_df, RecordedTransport(make_df(spark, calls, CALL_SCHEMA)), topic
    )
    assert to_sorted_rows(polls_df, "zone", "http_status", "error") == [
        ("AA", 200, None),
        ("denied", 401, "http_error"),
        ("html", 200, "not_object"),
        ("silent", None, "no_answer"),
        ("unknown", None, "no_recorded_call"),
    ]
    assert to_sorted_rows(topic.read(), "msg_key") == [(b"AA",)]
    assert "1 polls failed with status 401: http_error" in caplog.text


def test_restart_publishes_exactly_once_with_stable_message_ids(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    registry_df = make_df(
        spark,
        [make_registry_entry("7", "AA"), make_registry_entry("3", "AA")],
        REGISTRY_SCHEMA,
    )

    def run_stream():
        run = StreamRun.drain(str(tmp_path / "checkpoint"))
        publish_responses(
            str(tmp_path / "calls"), registry_df, topic, str(tmp_path / "failed"), run
        )
        return to_sorted_rows(topic.read(), "msg_offset", "msg_value")

    append_parquet_file(
        tmp_path / "calls",
        [make_api_call(1, "AA", answer()), make_api_call(2, "AA", "<p>", 502)],
        CALL_SCHEMA,
    )
    before_restart = run_stream()
    delete_last_commit(tmp_path / "checkpoint")
    append_parquet_file(
        tmp_path / "calls", [make_api_call(3, "AA", answer())], CALL_SCHEMA
    )
    after_restart = run_stream()
    assert after_restart[:1] == before_restart
    assert (
        len({json.loads(value)["id"] for _, value in after_restart})
        == len(after_restart)
        == 2
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "failed")), "request_id", "http_status"
    ) == [(2, 502)]


def test_repeated_polling_reloads_registry_and_cleans_up_temp_dirs(spark, tmp_path):
    calls_df = make_df(
        spark,
        [
            make_api_call(1, "AA", answer()),
            make_api_call(2, "BB", answer("BB"), time=timestamp_at(1)),
        ],
        CALL_SCHEMA,
    )
    registry_path = tmp_path / "registry.json"
    topic = FileTopic(spark, str(tmp_path / "topic"))
    poll_dirs_before = set(Path(get_shared_folder(spark)).glob("polls_*"))
    for zones in (["AA"], ["AA", "BB"]):
        registry_path.write_text(
            json.dumps([make_registry_entry("1", zone) for zone in zones], indent=2)
        )
        start_polling(
            str(registry_path),
            RecordedTransport(calls_df),
            topic,
            StreamRun.drain(str(tmp_path / "ticks")),
        )
    assert to_sorted_rows(topic.read(), "msg_key") == [(b"AA",), (b"AA",), (b"BB",)]
    assert set(Path(get_shared_folder(spark)).glob("polls_*")) == poll_dirs_before


def test_registry_round_trips_across_multiple_files(spark, tmp_path, awkward_dir):
    registry_df = spark.read.parquet(f"{awkward_dir}/zone_registry.parquet")
    write_registry(registry_df, str(tmp_path / "registry"), entries_per_file=5)
    assert {
        len(json.loads(path.read_bytes()))
        for path in (tmp_path / "registry").glob("part-*")
    } == {5, 1}
    assert to_sorted_rows(
        read_registry(spark, str(tmp_path / "registry"))
    ) == to_sorted_rows(registry_df)
    assert "made-up-token" not in repr(to_sorted_rows(mask_tokens(registry_df)))


@pytest.mark.parametrize("ending", ["", ', {"headers": "BB"}]'])
def test_malformed_registry_raises_without_leaking_token(spark, tmp_path, ending):
    (tmp_path / "registry.json").write_text(
        "[" + json.dumps(make_registry_entry("1", "AA")) + ending
    )
    with pytest.raises(
        Exception, match="Not a JSON array of registry entries: .*registry.json"
    ) as exc_info:
        read_registry(spark, str(tmp_path / "registry.json")).count()
    assert "made-up-token" not in str(exc_info.value)


def write_config(folder, **locations):
    (folder / "trial.toml").write_text(
        "".join(f'{name} = "{location}"\n' for name, location in locations.items())
    )
    return str(folder / "trial.toml")


@pytest.mark.parametrize(
    "store", ["service", "topic", "live", "warehouse", "quarantine", "checkpoints"]
)
def test_trial_run_rejects_real_store_with_sandbox_upstream(
    spark, tmp_path, sample_dir, store
):
    existing_file = append_parquet_file(
        tmp_path / store, [make_reading(1)], WAREHOUSE_SCHEMA
    )
    with pytest.raises(ConfigurationError, match=f"the real {store} also needs"):
        ingest.live_service_run(
            spark, sample_dir, write_config(tmp_path, **{store: tmp_path / store})
        )
    assert list((tmp_path / store).iterdir()) == [existing_file]


def test_trial_run_sends_configured_token_and_writes_to_sandbox_stores(
    spark, tmp_path, sample_dir
):
    def fake_urlopen(request, timeout):
        status = 200 if request.get_header("Auth-token") == "made-up-token" else 401
        raise HTTPError(
            request.full_url,
            status,
            "",
            None,
            io.BytesIO(json.dumps(answer()).encode()),
        )

    (tmp_path / "registry.json").write_text(
        json.dumps(
            [
                make_registry_entry("1", "AA"),
                make_registry_entry("2", "BB", "made-up-but-expired"),
            ]
        )
    )
    config_path = write_config(
        tmp_path,
        registry=tmp_path / "registry.json",
        service="https://grid.invalid/latest",
    )
    polls_df = ingest.live_service_run(spark, sample_dir, config_path, fake_urlopen)
    assert to_sorted_rows(polls_df, "zone", "http_status", "in_warehouse") == [
        ("AA", 200, True),
        ("BB", 401, False),
    ]


def test_trial_run_without_config_polls_all_registered_zones(spark, sample_dir):
    polls = to_sorted_dicts(ingest.live_service_run(spark, sample_dir))
    assert len(polls) == len(read_registered_zones(sample_dir)) and any(
        poll["in_warehouse"] for poll in polls
    )
