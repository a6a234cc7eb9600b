"""Test the parity-sketch similarity join against a brute-force comparison of all shingle set pairs."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_results_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    tokenize_lowercase,
    generate_text,
    run_reference_sql,
)
from zonewatt.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from zonewatt.llm.parity_sketch import (
    ShingleSets,
    SimilarityConfig,
    compute_blocking_keys,
    compute_folded_sketches,
    build_shingle_sets,
)
from zonewatt.llm.queries import near_copy_components


def shingles(text: str | None, n: int) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def reference_similar_pairs(
    shingle_sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b - a))
    ]


def reference_components(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for left, right in reference_similar_pairs(shingle_sets, similarity.percent):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label != max_label
            else labels
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate texts of varying lengths, each with variants above and below the similarity thresholds."""
    lengths = [*range(1, 40), 63, 66, 130, 255, 260, 520]
    return [
        apply_random_edits(generate_text(n, n), 50 * n + edits, edits * (1 + n // 100))
        for n in lengths
        for edits in range(6)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(1, 50),
        SimilarityConfig(2, 30),
    ],
)
def test_similar_sets_share_blocking_key_after_arbitrary_pruning_and_sketch_distance_is_lower_bound(
    similarity,
):
    texts = generate_near_duplicates()
    reference_sets = [shingles(text, similarity.shingle_words) for text in texts]
    shingle_sets = build_shingle_sets(pa.array(texts), similarity.shingle_words)
    assert np.diff(shingle_sets.offsets).tolist() == list(map(len, reference_sets))
    keys_by_sketch = defaultdict(list)
    retained_keys = defaultdict(set)
    folded_sketches = compute_folded_sketches(shingle_sets)
    for key, sketch_id, n_prunable in compute_blocking_keys(
        shingle_sets, similarity
    ).T.tolist():
        keys_by_sketch[sketch_id, n_prunable].append(key)
    for (sketch_id, n_prunable), keys in keys_by_sketch.items():
        retained_keys[sketch_id // 2].update(
            sorted(keys, key=lambda key: key % 1009)[: len(keys) - n_prunable]
        )
    for left, right in reference_similar_pairs(reference_sets, similarity.percent):
        assert (
            reference_sets[left] == reference_sets[right]
            or retained_keys[left] & retained_keys[right]
        )
        assert np.bitwise_count(
            folded_sketches[left] ^ folded_sketches[right]
        ).sum() <= len(reference_sets[left] ^ reference_sets[right])


def test_sets_skewed_into_one_block_share_blocking_key():
    skewed_sets = ShingleSets(
        np.array([*range(20), *range(21)], np.uint64), np.array([0, 20, 41])
    )
    keys, sketch_ids, _ = compute_blocking_keys(skewed_sets, SimilarityConfig())
    assert set(keys[sketch_ids == 0]) & set(keys[sketch_ids == 2])


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)]
)
def test_components_match_brute_force_with_multi_tile_cells(spark, similarity):
    long_text = generate_text(1, 30_000)
    base_text = generate_text(2, 150)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        *generate_near_duplicates(),
        long_text,
        apply_random_edits(long_text, 1, 200),
    ]
    texts += [apply_random_edits(base_text, seed, seed % 8) for seed in range(150)]
    texts += [f"{base_text} {generate_text(seed, seed)}" for seed in range(5, 60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), similarity, tile_shingles=2000
    )
    assert to_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == reference_components(texts, similarity)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [
        None,
        "",
        *generate_near_duplicates(),
        *(
            apply_random_edits(generate_text(2, 150), seed, seed % 6)
            for seed in range(60)
        ),
    ]
    shingle_sets = [shingles(text, 5) for text in texts]
    first_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = {
        (*sorted((first_ids[i], first_ids[j])), False)
        for i, j in reference_similar_pairs(shingle_sets, 80)
        if shingle_sets[i] != shingle_sets[j]
    }
    expected |= {
        (first_id, doc_id, True)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id and shingle_sets[doc_id]
    }
    pairs = to_sorted_rows(
        find_similar_pairs(make_documents_df(spark, texts), tile_shingles=2000)
    )
    assert sorted(
        (*sorted(doc_ids), is_identical) for *doc_ids, is_identical in pairs
    ) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(1, 90)
    )
    assert to_sorted_rows(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    docs = make_documents_df(
        spark,
        [text_a, text_a, f"{text_a} more", text_b, None, ""],
        [4, 4, None, 4, 7, 8],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "record", "digest", "place", "id")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *sorted([(4, text_a), (4, text_b)]),
        (7, None),
        (8, ""),
    ]
    assert to_sorted_rows(drop_near_duplicates(docs.limit(0))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        near_copy_components(spark, sample_dir),
        run_reference_sql("near_copy_components", sample_dir),
    )
