"""Tests for intermediate result storage and session defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.compare import to_sorted_rows
from zonewatt.session import default_settings
from zonewatt.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_space,
    get_shared_folder,
)


def mock_session_without_shared_dir(master):
    return Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext": Mock(master=master, getCheckpointDir=lambda: None),
        }
    )


def test_materialize_writes_stable_rows_to_shared_directory(spark):
    materialized_df = materialize(spark.range(3).selectExpr("uuid() AS id"), "ids")
    assert to_sorted_rows(materialized_df) == to_sorted_rows(
        materialized_df.repartition(2)
    )
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_space_deletes_discarded_results_and_cleans_up_on_exit(spark):
    df = materialize(spark.range(1, 2), "doubling_start")
    shared_dir = Path(get_shared_folder(spark))
    with scratch_space(spark, "doubled") as scratch:
        for _ in range(3):
            previous_df, df = df, scratch.save(df.selectExpr("id * 2 AS id"))
            scratch.discard(previous_df)
        assert (
            to_sorted_rows(df) == [(8,)]
            and len(list(shared_dir.glob("doubled_*"))) == 1
        )
    assert not list(shared_dir.glob("doubled_*")) and list(
        shared_dir.glob("doubling_start_*")
    )


def test_group_by_on_partitioned_table_avoids_shuffle(spark, capsys):
    with scratch_space(spark, "partitioned") as scratch:
        counts = (
            scratch.save_partitioned(
                spark.range(9).selectExpr("id % 3 AS key"), "key", 2
            )
            .groupBy("key")
            .count()
        )
        counts.explain()
        assert "Exchange" not in capsys.readouterr().out and to_sorted_rows(counts) == [
            (0, 3),
            (1, 3),
            (2, 3),
        ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_setting(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_session_without_shared_dir(master))


def test_local_mode_does_not_require_checkpoint_setting():
    assert get_shared_folder(mock_session_without_shared_dir("local[4]"))


def test_default_settings_respect_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
