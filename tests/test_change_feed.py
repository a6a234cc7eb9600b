"""Tests for the change feed with both low-volume keys and hot keys."""

from unittest.mock import patch

from pyspark.sql.types import StructType

from tests.builders import timestamp_at, make_df, make_reading, make_uuid
from tests.compare import to_sorted_rows
from zonewatt.jobs import change_feed
from zonewatt.operators.series import value_runs
from zonewatt.schemas import LIVE_SCHEMA, POSITION_SCHEMA
from zonewatt.sources.keyed import live_table


def test_only_hot_keys_use_value_runs_and_all_changes_follow_record_order(
    spark, tmp_path
):
    feed_table = change_feed.ChangeFeedTable(
        live_table(spark, str(tmp_path / "live")), str(tmp_path / "feed")
    )
    feed_table.create()
    feed_table.table.overwrite(
        make_df(
            spark,
            [make_reading(1, "A"), make_reading(2, "A"), make_reading(3, "A")],
            LIVE_SCHEMA,
        )
    )
    expected_state = dict.fromkeys((1, 2, 3), ("A", -1))
    expected_changes = []
    hot_keys = set()

    def spy_value_runs(df, *args):
        hot_keys.update(to_sorted_rows(df, "id"))
        return value_runs(df, *args)

    def make_hot_key_messages(offsets):
        return [(offset, 1, "AB"[offset // 70 % 2]) for offset in offsets]

    first_batch = [
        *make_hot_key_messages(range(150)),
        (500, 2, "B"),
        (501, 2, "B"),
        (503, 2, "A"),
        (505, 3, "A"),
        (506, 4, "A"),
    ]
    second_batch = [
        *make_hot_key_messages(range(100, 300)),
        (502, 2, "late"),
        (504, 3, "late"),
        (506, 4, "A"),
        (507, 4, "B"),
    ]
    for batch in (first_batch, second_batch):
        rows = [
            make_reading(
                key, zone, msg_time=timestamp_at(), msg_partition=0, msg_offset=offset
            )
            for offset, key, zone in batch
        ]
        with patch.object(change_feed, "value_runs", spy_value_runs):
            feed_table.upsert(
                make_df(
                    spark, reversed(rows), StructType([*LIVE_SCHEMA, *POSITION_SCHEMA])
                )
            )
        for offset, key, zone in batch:
            old_zone, old_offset = expected_state.get(key, (None, -1))
            if offset <= old_offset:
                continue
            expected_state[key] = zone, offset
            if old_zone is None:
                expected_changes.append((offset, "insert", zone))
            elif old_zone != zone:
                expected_changes += [
                    (offset, "update_before", old_zone),
                    (offset, "update_after", zone),
                ]

    assert to_sorted_rows(
        feed_table.changes(), "msg_offset", "change_type", "zone"
    ) == sorted(expected_changes)
    stored_rows = to_sorted_rows(
        feed_table.table.read(with_position=True), "id", "zone", "msg_offset"
    )
    assert stored_rows == [
        (make_uuid(key), *row) for key, row in expected_state.items()
    ]
    assert hot_keys == {(make_uuid(1),)}
