"""Tests for repetition metrics against a Python reference, and for quality filtering of clean and junk text."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    tokenize,
)
from zonewatt.llm.quality import QualityThresholds, drop_low_quality, evaluate_quality
from zonewatt.llm.queries import quality_verdicts


def repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_metrics(text: str | None) -> dict:
    words = tokenize(text)
    line_counts = Counter(line for line in (text or "").split("\n") if tokenize(line))
    n_repeat_words = len(repeated_ngram_positions(words, 8))
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(tokenize(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[position]) for position in repeated_ngram_positions(words, n)
        )
        for n in QualityThresholds().ngram_percent
    }


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "é\n\n \né\n \né \n<é>",
        "a b\r\na b\r\na b",
        generate_text(0, 60_000, 30),
    ]
    texts += [
        generate_text(seed, seed, vocabulary=3 + seed % 3).replace(" we ", "\n")
        for seed in range(80)
    ]
    results = collect_by_id(evaluate_quality(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_metrics(text).items() <= results[doc_id].items()


def test_each_rule_reports_its_rejection_reason(spark):
    line = generate_text(1, 7)
    texts = {
        "too_short": generate_text(2, 19),
        "repeated_words": f"{generate_text(3, 16)} {generate_text(4, 70)} {generate_text(3, 16)}",
        "repeated_lines": "\n".join(
            f"{line}\n{word}" for word in generate_text(5, 6).split()
        ),
        "repeated_2grams": " ".join(
            word for word in generate_text(6, 10).split() for _ in range(4)
        ),
        "symbols": generate_text(7, 40).replace(" ", " | "),
        None: generate_text(8, 20),
    }
    results = collect_by_id(
        evaluate_quality(make_documents_df(spark, list(texts.values())))
    )
    assert [(results[n]["reason"], results[n]["kept"]) for n in range(6)] == [
        (reason, reason is None) for reason in texts
    ]


def test_exactly_thirty_percent_repeated_words_passes(spark):
    texts = [
        f"{generate_text(1, 15)} {generate_text(2, n_between)} {generate_text(1, 15)}"
        for n_between in (70, 69)
    ]
    assert to_sorted_rows(
        evaluate_quality(make_documents_df(spark, texts)), "doc_id", "base_failed"
    ) == [(0, False), (1, True)]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [generate_text(1, 50)] * 3 + [None], [1, 1, None, 2]
    )
    docs_df = docs_df.withColumns(
        {
            "kept": F.lit("mine"),
            "row": F.lit(None).cast("int"),
            "n_words": F.lit("many"),
        }
    )
    assert to_sorted_rows(evaluate_quality(docs_df), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert to_sorted_rows(drop_low_quality(docs_df)) == to_sorted_rows(
        docs_df.filter("text IS NOT NULL")
    )
    assert to_sorted_rows(evaluate_quality(docs_df.limit(0))) == []


def test_quality_verdicts_query_measures_full_text_and_keeps_clean_documents(
    spark, sample_dir
):
    results = collect_by_id(quality_verdicts(spark, sample_dir))
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        assert reference_metrics(doc["text"]).items() <= results[doc["doc_id"]].items()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_results = [(label["quality"], results[label["doc_id"]]) for label in labels]
    assert all(
        result["kept"]
        for quality, result in labeled_results
        if quality and not result["base_failed"]
    )
    low_quality_kept = [
        result["kept"] for quality, result in labeled_results if not quality
    ]
    assert sum(low_quality_kept) < 0.2 * len(low_quality_kept)
