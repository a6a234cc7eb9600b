"""Tests for the file-backed topic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, timestamp_at, record
from tests.compare import to_sorted_rows
from zonewatt.operators.messages import decode_record_key, decode_record_value
from zonewatt.sources.topic import FileTopic, get_record_header, to_records


def records(spark, *pairs):
    messages = spark.createDataFrame(list(pairs), "zone string, message string")
    return to_records(messages, size=F.length("message"))


def test_records_are_keyed_by_zone_and_preserve_headers(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    topic.publish(records(spark, ("Zö", "é"), ("Zö", "bb"), (None, "ccc")), "first")
    decoded_df = topic.read().select(
        decode_record_key().alias("key"),
        decode_record_value().alias("text"),
        get_record_header("size"),
    )
    assert to_sorted_rows(decoded_df) == [
        (None, "ccc", "3"),
        ("Zö", "bb", "2"),
        ("Zö", "é", "1"),
    ]
    assert topic.read().select("msg_key", "msg_partition").distinct().count() == 2


def test_offsets_increase_across_history_and_empty_batches(spark, tmp_path):
    history = append_parquet_file(
        tmp_path / "history", [record(2**40, "old", timestamp_at())]
    )
    topic = FileTopic(spark, str(tmp_path / "topic"), history=str(history))
    topic.publish(records(spark, ("AA", "first")), "a")
    topic.publish(records(spark), "b")
    topic.publish(records(spark, ("AA", "second")), "c")
    assert [
        value for _, value in to_sorted_rows(topic.read(), "msg_offset", "msg_value")
    ] == [b"old", b"first", b"second"]


def test_publish_is_idempotent_and_rewrites_uncommitted_batch(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    topic.publish(records(spark, ("AA", "first try")), "batch")
    topic.publish(records(spark, ("AA", "second try")), "batch")
    assert to_sorted_rows(topic.read(), "msg_value") == [(b"first try",)]
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    topic.publish(records(spark, ("AA", "third try")), "batch")
    assert to_sorted_rows(topic.read(), "msg_value") == [(b"third try",)]


def test_read_raises_for_missing_file_unless_skip_expired_is_set(spark, tmp_path):
    expired_file = append_parquet_file(tmp_path, [record(1, "lost")])
    append_parquet_file(tmp_path, [record(2, "kept")])
    strict_df, lenient_df = (
        FileTopic(spark, str(tmp_path)).read(skip_expired=skip)
        for skip in (False, True)
    )
    expired_file.unlink()
    assert to_sorted_rows(lenient_df, "msg_value") == [(b"kept",)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        strict_df.collect()
