"""Tests for stop, restart and crash recovery of the streaming upsert into the keyed table."""

import pytest

from tests.builders import append_parquet_file, timestamp_at, make_message, record
from tests.compare import to_sorted_rows
from tests.crashes import delete_last_commit
from zonewatt.deployment import Deployment
from zonewatt.streaming.live import upsert_live_readings
from zonewatt.streaming.run import STREAM_SETTINGS, StreamRun


class LiveStreamHarness:
    """Manage a topic, keyed table and quarantine in one directory. Tests identify messages by zone."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.stores = Deployment(
            spark,
            {name: str(folder / name) for name in ("topic", "live", "quarantine")},
        )
        self.stores.topic().create()

    def publish(self, *records):
        return append_parquet_file(self.folder / "topic", records)

    def run(self, until_drained=True, **options):
        run = StreamRun(str(self.checkpoint), until_drained=until_drained, **options)
        return upsert_live_readings(
            self.stores.topic(), self.stores.live_table(), self.stores.quarantine(), run
        )

    def zones(self):
        return [
            zone
            for _, zone in to_sorted_rows(self.stores.live_table().read(), "id", "zone")
        ]

    def quarantined(self):
        return to_sorted_rows(self.stores.quarantine().read(), "msg_value", "reason")


@pytest.fixture
def site(spark, tmp_path):
    return LiveStreamHarness(spark, tmp_path)


def test_restart_reads_only_new_records_and_keeps_latest_per_key(site):
    site.publish(record(1, make_message(1, "old")), record(5, make_message(2, "kept")))
    site.run(start="earliest")
    site.publish(
        record(6, make_message(1, "corrected", timestamp_at(-100))),
        record(2, make_message(2, "overtaken"), partition=1),
    )
    query = site.run(start="earliest")
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert site.zones() == ["corrected", "kept"]


def test_batch_replay_is_idempotent_for_table_and_quarantine(site):
    site.publish(record(1, make_message(1)), record(2, "made-up junk"))
    site.run(start="earliest")
    delete_last_commit(site.checkpoint)
    site.run()
    site.run()
    assert (site.zones(), site.quarantined()) == (
        ["AA"],
        [(b"made-up junk", "unparseable")],
    )


def test_new_checkpoint_does_not_overwrite_existing_quarantine(site):
    first_file = site.publish(record(1, "first junk"))
    site.run(start="earliest")
    site.publish(record(2, "second junk"))
    first_file.unlink()
    site.checkpoint = site.folder / "new_checkpoint"
    site.run(start="earliest")
    assert [value for value, _ in site.quarantined()] == [b"first junk", b"second junk"]


def test_default_start_position_skips_backlog_permanently(site):
    site.publish(record(1, make_message(1, "backlog"), timestamp_at(1)))
    site.run()
    site.publish(
        record(
            2, make_message(2, "polled long ago", timestamp_at(-100)), timestamp_at(1)
        )
    )
    site.run(start="earliest")
    assert site.zones() == ["polled long ago"]


def test_late_record_with_earlier_timestamp_is_stored(spark, tmp_path):
    harness = LiveStreamHarness(spark, tmp_path / "a site")
    harness.publish(record(1, make_message(1, "backlog"), timestamp_at(days=9999)))
    harness.run()
    harness.publish(
        record(2, make_message(2, "six minutes behind"), timestamp_at(minutes=-6))
    )
    query = harness.run()
    assert (
        harness.zones() == ["six minutes behind"]
        and query.lastProgress.numInputRows == 1
    )


def test_starting_from_latest_on_empty_topic_skips_no_records(site):
    site.run()
    site.publish(record(1, make_message(1)))
    site.run()
    assert site.zones() == ["AA"]


def test_stream_skips_expired_records_even_in_uncommitted_batch(site):
    expiring_files = [site.publish(record(1, make_message(1, "read in time")))]
    site.run(start="earliest")
    delete_last_commit(site.checkpoint)
    expiring_files.append(site.publish(record(2, make_message(2, "never read"))))
    site.publish(record(3, make_message(3, "retained")))
    for path in expiring_files:
        path.unlink()
    site.run()
    assert site.zones() == ["read in time", "retained"]


def test_stream_runs_until_stopped_when_draining_is_disabled(spark, site):
    query = site.run(until_drained=False)
    try:
        site.publish(record(1, make_message(1)))
        query.processAllAvailable()
        assert query.isActive and site.zones() == ["AA"]
    finally:
        query.stop()
    assert not any(spark.conf.get(key, None) for key in STREAM_SETTINGS)


def test_invalid_start_position_is_rejected():
    with pytest.raises(ValueError, match="start must be"):
        StreamRun("unused", start="yesterday")
