"""Test repair and replay of quarantined records. The malformed values are synthetic."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, make_message, record
from tests.compare import to_sorted_dicts, to_sorted_rows
from zonewatt.deployment import Deployment
from zonewatt.jobs.quarantine import repair_numbers, replay_quarantine
from zonewatt.plans.steps import reject_invalid
from zonewatt.plans.stores import quarantine_replay
from zonewatt.sources.topic import FileTopic
from zonewatt.streaming.live import upsert_live_readings
from zonewatt.streaming.run import StreamRun


def test_repairs_only_in_range_numbers_and_rounds_half_away_from_zero(spark):
    cases = {
        "2.5": "3",
        "-2.5": "-3",
        "0.49999999999999999999": "0",
        "1.5e2": "150",
        "1e-999999999": "0",
    }
    cases |= {
        '"7"': "7",
        '"\\u0037.5"': "8",
        "2147483647.4": "2147483647",
        "-2147483648.4": "-2147483648",
    }
    cases |= {
        unchanged: unchanged
        for unchanged in (
            "2147483647.5",
            "1e400",
            '" 7"',
            '"07"',
            '"NaN"',
            '""',
            "[1.5]",
            "true",
            "null",
        )
    }
    template = '{{"powerImportTotal":{0},"powerExportBreakdown":{{"a,}}":{0}}}, "zoneid": "1.5", "other": {{"x": 1.50}}}}'
    input_df = spark.createDataFrame(
        [(template.format(value),) for value in cases], "text string"
    )
    actual = dict(input_df.select("text", repair_numbers(F.col("text"))).collect())
    assert actual == {
        template.format(value): template.format(expected)
        for value, expected in cases.items()
    }


def test_replay_preserves_order_skips_superseded_records_and_is_idempotent(
    spark, tmp_path
):
    deployment = Deployment(
        spark, {name: str(tmp_path / name) for name in ("topic", "live", "quarantine")}
    )

    def drain_and_replay():
        upsert_live_readings(
            deployment.topic(),
            deployment.live_table(),
            deployment.quarantine(),
            StreamRun.drain(str(tmp_path)),
        )
        return to_sorted_rows(
            replay_quarantine(deployment.quarantine(), deployment.topic()),
            "msg_offset",
            "action",
        )

    import_totals = [(1, 1.2), (1, "2"), (1, 3.3), (2, 4.4), (2, 5), (3, "many")]
    records = [
        record(n, make_message(i, f"Z{n}", powerImportTotal=mw))
        for n, (i, mw) in enumerate(import_totals)
    ]
    append_parquet_file(
        tmp_path / "topic",
        [
            *records,
            record(6, "junk"),
            record(7, make_message(4, " ", powerImportTotal=0.5)),
        ],
    )
    with patch.object(
        FileTopic, "publish", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        drain_and_replay()
    expected_actions = [
        (0, "republished"),
        (1, "republished"),
        (2, "republished"),
        (3, "superseded"),
    ]
    assert (
        drain_and_replay()
        == drain_and_replay()
        == expected_actions + [(n, "unmendable") for n in (5, 6, 7)]
    )
    republished = to_sorted_rows(
        deployment.topic().read().filter("msg_offset > 7"),
        "msg_time",
        "msg_offset",
        "msg_value",
    )
    assert [json.loads(value)["powerImportTotal"] for *_, value in republished] == [
        1,
        2,
        3,
    ]
    assert to_sorted_rows(deployment.live_table().read(), "import_total") == [
        (3,),
        (5,),
    ]
    assert (b"junk",) in to_sorted_rows(deployment.quarantine().read(), "msg_value")


def test_replay_query_covers_every_rejected_record_and_changes_only_numbers(
    spark, data_dir
):
    def matches_within_rounding(old, new):
        if isinstance(old, dict):
            return old.keys() == new.keys() and all(
                matches_within_rounding(old[key], new[key]) for key in old
            )
        return old == new or (isinstance(new, int) and abs(float(old) - new) <= 0.5)

    rejected_records = {
        (row["msg_partition"], row["msg_offset"]): row
        for row in to_sorted_dicts(reject_invalid(spark, data_dir))
    }
    replay_results = to_sorted_dicts(quarantine_replay(spark, data_dir))
    assert [
        (row["msg_partition"], row["msg_offset"]) for row in replay_results
    ] == sorted(rejected_records)
    assert any(row["action"] == "republished" for row in replay_results)
    for row in replay_results:
        assert (
            (row["action"] == "republished")
            == (row["id"] is not None)
            == (row["message"] is not None)
        )
        if row["message"]:
            original = json.loads(
                bytes.fromhex(
                    rejected_records[row["msg_partition"], row["msg_offset"]][
                        "msg_value"
                    ]
                )
            )
            assert matches_within_rounding(original, json.loads(row["message"]))
