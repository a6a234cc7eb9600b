"""Test Grace hash deduplication against a reference that groups by the full text."""

from collections import defaultdict
from unittest import mock

from pyspark.sql import functions as F

from tests.compare import assert_results_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_reference_sql,
)
from zonewatt.llm import exact_dedup
from zonewatt.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    find_first_occurrences,
)
from zonewatt.llm.queries import exact_copies


def test_hash_table_compares_content_when_all_hashes_collide():
    assert find_first_occurrences(
        [7] * 5, ["a", "b", "a", "c", "b"], order=[4, 3, 2, 1, 0]
    ).tolist() == [2, 4, 2, 3, 4]


def test_repartitions_oversized_buckets_with_skewed_duplicates(spark):
    texts = [
        generate_text(0 if doc_id % 3 == 0 else doc_id % 170, 8)
        for doc_id in range(600)
    ] + 2 * EDGE_CASE_TEXTS
    texts += ["x" * 70_000 + "y", "one ", "One"]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    with mock.patch.object(
        exact_dedup, "_resolve", wraps=exact_dedup._resolve
    ) as resolve_spy:
        result_df = find_duplicates(
            make_documents_df(spark, texts).repartition(24), bucket_bytes=3000
        )
    assert resolve_spy.call_count > 1
    assert to_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sorted(expected)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = make_documents_df(
        spark,
        ["a", "a", "a", "b", "c", "c", None, ""],
        [5, 5, None, 5, None, None, 9, 8],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "place", "row", "id", "digest")}
    )
    assert to_sorted_rows(
        find_duplicates(docs).filter("kept"), "doc_id", "group_size"
    ) == [(None, 2), (5, 1), (5, 3), (9, 2)]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
        (9, None),
    ]
    assert to_sorted_rows(drop_exact_duplicates(docs.limit(0))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        exact_copies(spark, sample_dir), run_reference_sql("exact_copies", sample_dir)
    )
