"""Test the sharded Katz backoff model against a textbook recursive implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    tokenize_lowercase,
    generate_text,
)
from zonewatt.llm.katz import good_turing_discounts, train_and_score, train_katz
from zonewatt.llm.queries import katz_scores

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.n_by_count = Counter(
            (len(history), count)
            for history, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.normaliser = cache(self.normaliser)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context: tuple, count: int) -> float:
        n_1, n_r, n_r_plus_1, n_6 = (
            self.n_by_count[len(context), r] for r in (1, count, count + 1, 6)
        )
        if count > 5 or 6 * n_6 >= n_1:
            return count
        discount = ((count + 1) * n_r_plus_1 / (count * n_r) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return count * discount if 0 < discount < 1 else count

    def normaliser(self, context: tuple) -> tuple[int, float]:
        word_counts = self.followers[context]
        discounted_total = math.fsum(
            self.discounted(context, count) for count in word_counts.values()
        )
        total = word_counts.total() + (discounted_total == word_counts.total())
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        total, backoff_weight = self.normaliser(context)
        if count := self.followers[context][word]:
            return self.discounted(context, count) / total
        return (
            backoff_weight * self.probability(context[1:], word)
            if context
            else backoff_weight
        )

    def scores(self, text: str | None) -> dict:
        unigram_counts = self.followers[()]
        ngrams = self.events(text)
        n_train_tokens = unigram_counts.total()
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(word in unigram_counts for _, word in ngrams),
            "train_tokens": n_train_tokens,
            "base_score": sum(
                math.log10(
                    (unigram_counts[word] + 1)
                    / (n_train_tokens + len(unigram_counts) + 1)
                )
                for _, word in ngrams
            ),
            "score": sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        }


def assert_scores_match(
    row: dict, reference_model: ReferenceKatzModel, text: str | None
) -> None:
    expected = reference_model.scores(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected, rel=1e-9)


def test_good_turing_discounts_match_worked_example():
    discounts = good_turing_discounts([0, 120, 40, 20, 12, 8, 5])
    assert discounts.tolist() == pytest.approx(
        [1, 5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3, 1]
    )
    assert good_turing_discounts([0] * 7).tolist() == [1] * 7


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed, vocabulary=900) for seed in range(90)),
    ]
    texts += [
        f"of the {generate_text(seed, 1)} of the {generate_text(seed, 2, 20)}"
        for seed in range(500)
    ]
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order
    )
    vocabulary = [*reference_model.followers[()], UNKNOWN]
    for context in [*list(reference_model.followers)[::100], (UNKNOWN,) * (order - 1)]:
        assert math.fsum(
            reference_model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)
    scores_by_id = collect_by_id(
        train_and_score(
            make_documents_df(spark, texts),
            F.col("doc_id") % 4 > 0,
            order=order,
            shard_tokens=800,
        )
    )
    for doc_id, text in enumerate(texts):
        assert_scores_match(scores_by_id[doc_id], reference_model, text)


def test_persisted_model_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark,
):
    texts = [generate_text(seed % 25, 30, vocabulary=300) for seed in range(30)]
    model = train_katz(make_documents_df(spark, texts), order=2)
    reference_model = ReferenceKatzModel(texts, 2)
    eval_texts = {None: "never seen words", 1: texts[3], 2: None}
    docs = make_documents_df(spark, [*eval_texts.values(), texts[3]], [*eval_texts, 1])
    rows = to_sorted_dicts(
        model.score(
            docs.withColumns(
                {name: F.lit("mine") for name in ("score", "id", "training")}
            )
        )
    )
    assert [row["doc_id"] for row in rows] == [None, 1, 1, 2]
    for row in rows:
        assert_scores_match(row, reference_model, eval_texts[row["doc_id"]])
    assert to_sorted_rows(model.score(docs.limit(0))) == []


def test_all_words_are_out_of_vocabulary_without_training_rows(spark):
    scored_df = train_and_score(
        make_documents_df(spark, ["a b"]), F.lit(None).cast("boolean"), order=2
    )
    assert to_sorted_rows(scored_df) == [(0, True, 3, 0, 0, 0.0, 0.0)]


def test_query_trains_on_six_folds_and_scores_all_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs
    }
    reference_model = ReferenceKatzModel(
        [doc["text"] for doc in docs if not held_out[doc["doc_id"]]], 3
    )
    scores_by_id = collect_by_id(katz_scores(spark, sample_dir))
    assert {doc_id: row["held_out"] for doc_id, row in scores_by_id.items()} == held_out
    for doc in docs:
        assert_scores_match(scores_by_id[doc["doc_id"]], reference_model, doc["text"])
