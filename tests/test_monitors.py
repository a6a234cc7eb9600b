"""Streaming results do not depend on micro-batch boundaries, restarts or crashes."""

from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    append_parquet_file,
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    record,
)
from tests.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.crashes import delete_last_commit
from zonewatt.plans.dataset import Dataset
from zonewatt.plans.statements import load_statements
from zonewatt.schemas import LIVE_SCHEMA
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.topic import FileTopic
from zonewatt.streaming import current, findings
from zonewatt.streaming.closed_hours import HourlyWindowStore, emit_closed_hours
from zonewatt.streaming.live import append_to_archive
from zonewatt.streaming.run import StreamRun

# Maps each SQL statement name to its streaming job and the readers for any inputs besides the topic.
JOBS = {
    "archive_stream_append": (append_to_archive,),
    "stream_zone_trend": (current.track_zone_trend,),
    "stream_zone_trend_closed": (emit_closed_hours,),
    "stream_sliding_clean_share": (current.track_clean_share,),
    "stream_latest_per_zone": (current.track_latest_readings, Dataset.registry),
    "stream_poll_sessions": (current.track_poll_sessions,),
    "stream_new_snapshots": (findings.emit_new_snapshots,),
    "stream_border_match": (findings.emit_border_disagreements,),
    "stream_load_alerts": (findings.emit_load_alerts, Dataset.readings),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that publishes records and drains the topic with a job, reusing one checkpoint across calls."""

    def publish_and_drain(records, job, *inputs):
        append_parquet_file(tmp_path / "topic", records)
        run = StreamRun.drain(str(tmp_path / "checkpoint"))
        return job(
            FileTopic(spark, str(tmp_path / "topic")),
            *inputs,
            str(tmp_path / "result"),
            run,
        )

    return publish_and_drain


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restart_and_crash(
    spark, tmp_path, awkward_dir, feed, name
):
    job, *readers = JOBS[name]
    inputs = [read(Dataset(spark, awkward_dir)) for read in readers]
    records = pq.read_table(f"{awkward_dir}/topic_records.parquet").to_pylist()
    Random(0).shuffle(records)
    if job is emit_closed_hours:
        records.sort(key=lambda row: row["msg_time"])
    feed(records[:900], job, *inputs)
    feed(records[900:], job, *inputs)
    delete_last_commit(tmp_path / "checkpoint")
    assert_results_equal(
        feed([], job, *inputs).output.read(),
        run_sql(load_statements()[name], awkward_dir),
    )


@pytest.mark.parametrize("name", ["stream_new_snapshots", "stream_zone_trend_closed"])
def test_drains_out_of_order_backlog_in_multiple_micro_batches(
    spark, tmp_path, awkward_dir, name
):
    records = pq.read_table(f"{awkward_dir}/topic_records.parquet").to_pylist()
    for part in range(3):
        append_parquet_file(tmp_path / "topic", records[part::3])
    topic = FileTopic(
        spark, str(tmp_path / "topic"), options={"maxBytesPerTrigger": "1"}
    )
    job = JOBS[name][0](
        topic, str(tmp_path / "result"), StreamRun.drain(str(tmp_path / "checkpoint"))
    )
    assert job.queries[0].lastProgress.batchId == 2
    assert_results_equal(
        job.output.read(), run_sql(load_statements()[name], awkward_dir)
    )


def make_poll_record(offset, event_hour, published=None, **fields):
    return record(
        offset,
        make_message(offset, time=timestamp_at(event_hour), **fields),
        timestamp_at(event_hour if published is None else published),
    )


def test_late_message_merges_two_sessions(feed):
    separate_df = feed(
        [make_poll_record(1, 0), make_poll_record(2, 4)], current.track_poll_sessions
    ).output.read()
    assert to_sorted_rows(separate_df) == [
        ("AA", timestamp_at(0), timestamp_at(0), 1),
        ("AA", timestamp_at(4), timestamp_at(4), 1),
    ]
    merged_df = feed(
        [make_poll_record(3, 2, published=50)], current.track_poll_sessions
    ).output.read()
    assert to_sorted_rows(merged_df) == [("AA", timestamp_at(0), timestamp_at(4), 3)]


def test_new_record_rewrites_only_affected_session(spark, tmp_path, feed):
    feed(
        [make_poll_record(n, 10 * (n // 2), zone="AB"[n % 2]) for n in range(20)],
        current.track_poll_sessions,
    )
    feed([make_poll_record(99, 31, zone="A")], current.track_poll_sessions)
    written_df = spark.read.parquet(str(tmp_path / "result/generation=0/write_no=2"))
    assert to_sorted_rows(written_df) == [
        ("A", timestamp_at(30), timestamp_at(31), 2, False)
    ]


def test_window_closes_and_is_evicted_from_state_four_hours_after_its_end(
    spark, tmp_path, feed
):
    first_run = feed(
        [
            make_poll_record(1, 0.5),
            make_poll_record(2, 4.9),
            make_poll_record(3, 30, published=5),
        ],
        emit_closed_hours,
    )
    assert to_sorted_rows(first_run.output.read()) == []
    second_run = feed(
        [make_poll_record(4, 5), make_poll_record(5, 0.6, published=5.1)],
        emit_closed_hours,
    )
    assert to_sorted_rows(second_run.output.read(), "hour_start", "n_readings") == [
        (timestamp_at(0), 1)
    ]
    window_store = HourlyWindowStore(spark, str(tmp_path / "result"), 7200)
    assert window_store.open_hours.read().count() == 2
    assert to_sorted_rows(window_store.set_aside.read(), "msg_offset", "reason") == [
        (3, "delayed"),
        (5, "delayed"),
    ]


def test_lagging_partition_message_is_recorded_as_late_after_crash_during_window_close(
    spark, tmp_path, feed
):
    with patch.object(
        KeyedTable, "overwrite", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        feed([make_poll_record(1, 0.5), make_poll_record(2, 9)], emit_closed_hours)
    hourly_df = feed(
        [make_poll_record(3, 0.6), make_poll_record(4, 5), make_poll_record(5, 20)],
        emit_closed_hours,
    ).output.read()
    assert to_sorted_rows(hourly_df, "hour_start", "n_readings") == [
        (timestamp_at(0), 1),
        (timestamp_at(5), 1),
        (timestamp_at(9), 1),
    ]
    late_df = spark.read.parquet(str(tmp_path / "result/set_aside"))
    assert to_sorted_rows(late_df, "msg_offset", "reason") == [(3, "hour_closed")]


def test_duplicate_border_flows_add_no_state_or_output_rows(spark, tmp_path, feed):
    border_records = [
        make_poll_record(1, 0, powerExportBreakdown={"BB": 100}),
        make_poll_record(2, 0, zone="BB", powerImportBreakdown={"AA": 50}),
    ]
    for _ in range(3):
        disagreements_df = feed(
            border_records, findings.emit_border_disagreements
        ).output.read()
    assert to_sorted_rows(disagreements_df, "sent_mw", "received_mw") == [(100, 50)]
    assert spark.read.parquet(str(tmp_path / "result_figures")).count() == 2


def test_windows_close_in_long_running_job(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    topic.create()
    job = emit_closed_hours(
        topic, str(tmp_path / "result"), StreamRun(str(tmp_path / "checkpoint"))
    )
    try:
        append_parquet_file(
            tmp_path / "topic",
            [
                make_poll_record(1, 0.5),
                make_poll_record(2, 0.6, published=9),
                make_poll_record(3, 9),
            ],
        )
        for query in job.queries:
            query.processAllAvailable()
        assert to_sorted_rows(job.output.read(), "hour_start", "n_readings") == [
            (timestamp_at(0), 1)
        ]
    finally:
        job.stop()
    assert not spark.streams.active


def test_alerts_keep_original_baseline_and_are_deduplicated(spark, feed):
    def make_baseline_df(mw):
        return make_df(spark, [make_reading(0, consumption_total=mw)], LIVE_SCHEMA)

    records = [
        make_poll_record(mw, 24, powerConsumptionTotal=mw) for mw in (74, 75, 125, 126)
    ]
    feed(records[:3], findings.emit_load_alerts, make_baseline_df(100))
    alerts_df = feed(
        records, findings.emit_load_alerts, make_baseline_df(1000)
    ).output.read()
    assert to_sorted_rows(
        alerts_df, "consumption_total", "baseline_mw", "direction"
    ) == [(74, 100, "low"), (126, 100, "high")]
