"""Tests for serializing record batches and routing them between shards."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.compare import to_sorted_rows
from zonewatt.llm.batches import prepare_workers
from zonewatt.llm.parcels import (
    Exchange,
    ShardedTable,
    distinct_records,
    find_records,
    pack,
    unpack_records,
)


@given(
    arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(0, 30))), st.booleans()
)
def test_pack_unpack_round_trip(records, ascending):
    records = np.sort(records) if ascending else records
    assert np.array_equal(
        unpack_records(pa.array([pack(records)] * 2)), np.tile(records, 2)
    )


@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**40, 2**41])] * 3))] * 2)
def test_sorts_and_finds_records_too_wide_for_one_integer(stored_rows, lookup_rows):
    record_arrays = [
        np.array(rows, np.int64).reshape(-1, 3).T for rows in (stored_rows, lookup_rows)
    ]
    distinct, inverse_indices = distinct_records(record_arrays[0])
    sorted_rows = sorted(set(stored_rows))
    assert (
        list(map(tuple, distinct.T)) == sorted_rows
        and [sorted_rows[index] for index in inverse_indices] == stored_rows
    )
    match_indices = find_records(distinct, record_arrays[1]).tolist()
    assert match_indices == [
        sorted_rows.index(row) if row in sorted_rows else -1 for row in lookup_rows
    ]


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_lookup_results_match_keys_with_direct_and_relayed_routing(spark, fan_out):
    def generate_keys(row: pa.Table) -> np.ndarray:
        return np.random.default_rng(row["address"][0].as_py()).integers(
            0, 90, (1, 40 * row["address"][0].as_py())
        )

    def check_values(row: pa.Table, values: np.ndarray) -> pa.Table:
        keys = generate_keys(row).ravel()
        return pa.table(
            {"right": [np.array_equal(values.ravel(), keys * 10 + (keys % 20 < 15))]}
        )

    prepare_workers(spark)
    shards_df = spark.range(15).toDF("address")
    table = ShardedTable(
        shards_df,
        Exchange(20, fan_out),
        lambda keys: keys[0] % 20,
        lambda shard, keys: keys * 10 + shard.num_rows,
    )
    assert (
        to_sorted_rows(
            table.look_up(
                spark.range(7).toDF("address"),
                generate_keys,
                check_values,
                "right boolean",
            )
        )
        == [(True,)] * 7
    )
