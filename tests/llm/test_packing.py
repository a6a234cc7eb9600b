"""Tests for sequence packing: swap-based local search and the document-to-sequence round trip."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from zonewatt.llm.bin_search import best_fit_decreasing, improve_by_swaps
from zonewatt.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from zonewatt.llm.queries import packed_pieces, tokenizer_file


def count_gapless_sequences(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize(
    ("bins", "improved"),
    [
        pytest.param([[7], [3]], [[3, 7]], id="move"),
        pytest.param([[5, 4], [6]], [[4, 6], [5]], id="one for one"),
        pytest.param([[4, 5], [7]], [[4, 5], [7]], id="nothing to gain"),
        pytest.param([[2, 2, 5], [5]], [[2, 2], [5, 5]], id="two for one"),
        pytest.param([[3, 6], [2, 2]], [[2, 2, 6], [3]], id="one for two"),
    ],
)
def test_applies_each_swap_type(bins, improved):
    assert sorted(map(sorted, improve_by_swaps(bins, 10))) == improved


def test_swaps_reduce_bin_count_after_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(500, 1000) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert len(initial_bins) > 1.08 * sum(lengths) / 2048
    assert len(improve_by_swaps(initial_bins, 2048)) < 0.97 * len(initial_bins)


@given(st.lists(st.integers(1, 40)))
def test_swaps_preserve_items_and_never_decrease_squared_fill(lengths):
    initial_bins = best_fit_decreasing(lengths, 40)
    improved_bins = improve_by_swaps(initial_bins, 40)
    assert sorted(chain(*improved_bins)) == sorted(lengths) and all(
        0 < sum(items) <= 40 for items in improved_bins
    )
    assert sum(sum(items) ** 2 for items in improved_bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        *(generate_text(n, n % 40) for n in range(300)),
    ]
    chunks_df = chunk_documents(
        make_documents_df(spark, texts), tokenizer_file(), end_id=9, capacity=64
    )
    packed_df = pack_chunks(chunks_df, capacity=64, group_pieces=40)
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    packed_chunks = to_sorted_dicts(packed_df.drop("ids"))
    assert (
        count_gapless_sequences(packed_chunks, 64)
        <= 1.01 * sum(chunk["length"] for chunk in packed_chunks) / 64
    )
    restored = defaultdict(list)
    for chunk in packed_chunks:
        assert chunk["start"] == len(restored[chunk["doc_id"]]) and (
            chunk["length"] == 64 or chunk["piece"] == 0
        )
        token_ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")
        restored[chunk["doc_id"]] += token_ids[chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 9] for text in texts
    ]


def test_handles_invalid_lengths_duplicates_column_collisions_and_empty_input(spark):
    chunks_df = spark.createDataFrame(
        [(None,), (0,), (11,), (5,), (5,), (10,)], "length int"
    )
    chunks_df = chunks_df.withColumns(
        {name: F.lit("mine") for name in ("item", "offset", "full", "group")}
    )
    unassigned = [(length, None, "mine") for length in (None, 0, 11)]
    expected = [
        *unassigned[:2],
        (5, 0, "mine"),
        (5, 5, "mine"),
        (10, 0, "mine"),
        unassigned[2],
    ]
    assert (
        to_sorted_rows(pack_chunks(chunks_df, capacity=10), "length", "offset", "item")
        == expected
    )
    docs_df = make_documents_df(spark, ["a", "a", None], [1, 1, None]).withColumn(
        "length", F.lit("mine")
    )
    assert to_sorted_rows(
        chunk_documents(docs_df, tokenizer_file(), 0), "doc_id", "length"
    ) == [(None, 1), (1, 2), (1, 2)]
    assert (
        to_sorted_rows(
            pack_chunks(chunk_documents(docs_df.limit(0), tokenizer_file(), 0))
        )
        == []
    )


def test_packed_pieces_query_packs_all_documents_near_optimally(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    chunks = to_sorted_dicts(packed_pieces(spark, sample_dir))
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk["length"] for chunk in chunks) == n_tokens
    assert count_gapless_sequences(chunks, 2048) <= math.ceil(n_tokens / 2048) + 1
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
