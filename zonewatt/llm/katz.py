"""An n-gram language model with Katz backoff (Katz, 1987), trained on a full corpus without count cut-offs.

    P(w | h) = discounted count(h w) / count(h)     if h w was seen
               weight(h) * P(w | h without its first word)     otherwise

Counts use Good-Turing discounting, and the backoff weight(h) redistributes exactly the freed probability mass to words
not seen after h. Mass freed from unigrams goes to the unknown word. A context with no freed mass gets a pseudocount
of one for unseen events.

Each n-gram order is stored in its own table, sharded by context so that a single task can aggregate each context. To
avoid skew, a *hot* context (one that would fill a large part of a shard) is spread across all shards instead, and its
aggregates are shipped in the task closure. There are at most `HOT_CONTEXTS_PER_SHARD` hot contexts per shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import (
    ROLLING_HASH_BASE,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from zonewatt.llm.parcels import (
    Exchange,
    ShardedTable,
    distinct_records,
    find_records,
    pack,
    shuffle_records,
    unpack_records,
)
from zonewatt.llm.vocabulary import (
    START,
    Vocabulary,
    to_list_array,
    build_vocabulary,
    build_token_blocks,
    get_list_values,
    save_partitioned_by_address,
)
from zonewatt.workspace import ScratchTables, materialize, scratch_space

ORDER = 3
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
SHARD_TOKENS = 800_000
HOT_CONTEXTS_PER_SHARD = 4

_COUNTS_SCHEMA = (
    "address long, grams binary, n_by_count array<long>, frequent array<long>"
)
_WEIGHTS_SCHEMA = "address long, contexts binary, busy array<struct<context: long, total: long, freed: double, lower: double>>"


def good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Compute the discount factor for each count from 0 to `MAX_DISCOUNTED` + 1, given the number of n-grams per count.

    A count is left undiscounted if the statistics are too sparse to give a factor between 0 and 1.
    """
    n = np.asarray(count_of_counts, float)
    counts = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1] / n[1]
        factors = ((counts + 1) * n[counts + 1] / (counts * n[counts]) - correction) / (
            1 - correction
        )
    return np.concatenate(
        [
            [1.0],
            np.where((correction < 1) & (factors > 0) & (factors < 1), factors, 1.0),
            [1.0],
        ]
    )


@dataclass(frozen=True)
class _NgramOrder:
    """Metadata that tasks need for one n-gram order. The last three fields are populated after counting."""

    n: int
    n_shards: int
    busy: np.ndarray
    discounts: np.ndarray | None = None
    busy_totals: np.ndarray | None = None
    busy_weights: np.ndarray | None = None

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        hashes = _hash_ngrams(grams[:-1])
        hot_indices = np.flatnonzero(self.find_busy(hashes) >= 0)
        hashes[hot_indices] = _hash_ngrams(grams.take(hot_indices, axis=1))
        return ((hashes.view(np.uint64) >> 32) * self.n_shards >> 32).view(np.int64)

    def find_busy(self, context_hashes: np.ndarray) -> np.ndarray:
        return pc.index_in(context_hashes, pa.array(self.busy)).fill_null(-1).to_numpy()

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[np.minimum(counts, MAX_DISCOUNTED + 1)]

    def answer(self, shard: pa.Table, grams: np.ndarray) -> list[np.ndarray]:
        """Look up the count and context total of seen n-grams, and the backoff weight (as int64 bits) of unseen ones."""
        ngram_records = unpack_records(shard["grams"], self.n + 1)
        contexts = unpack_records(shard["contexts"], 2)
        counts = np.append(ngram_records[-1], 0)[
            find_records(ngram_records[:-1], grams)
        ]
        context_indices = find_records(
            ngram_records[:-2, _context_starts(ngram_records[:-1])], grams[:-1]
        )
        hot_indices = self.find_busy(_hash_ngrams(grams[:-1]))
        totals = np.where(
            hot_indices >= 0,
            self.busy_totals[hot_indices],
            np.append(contexts[0], 1)[context_indices],
        )
        weights = np.where(
            hot_indices >= 0,
            self.busy_weights[hot_indices],
            np.append(contexts[1].view(float), 1.0)[context_indices],
        )
        return [
            counts,
            np.where(counts > 0, totals, 1),
            np.where(counts > 0, 0.0, weights).view(np.int64),
        ]

    def factors(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode lookup results into a seen mask and each n-gram's probability (if seen) or backoff weight (if not)."""
        counts, totals, weights = answers.reshape(3, answers.shape[1])
        return counts > 0, np.where(
            counts > 0, self.discounted(counts) / totals, weights.view(float)
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model, with its tables stored in the shared directory. See `train_katz`."""

    vocabulary: Vocabulary
    orders: tuple[tuple[_NgramOrder, ShardedTable], ...]

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row of `docs`.

        `score` is the log10 probability of the text's words and end token. `base_score` is the same under an add-one
        smoothed unigram model, and `n_known` counts in-vocabulary tokens. A null or empty text has only the end token.
        Every row is scored, including those with a null or duplicate id. Other columns are not read. Empty input
        returns an empty result.
        """
        with scratch_space(docs.sparkSession, "scoring") as scratch:
            blocks = self.vocabulary.encode(
                build_token_blocks(docs, id_col, text_col, F.lit(False), scratch),
                scratch,
            )
            return _score_documents(self, blocks, id_col, scratch).drop("held_out")


def train_katz(
    docs: DataFrame,
    text_col: str = "text",
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Train a model on all n-grams of up to `order` tokens in `docs`, including duplicate rows.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. If `docs` is empty,
    every word is out of vocabulary, so every text has probability 1.
    """
    with scratch_space(docs.sparkSession, "training") as scratch:
        texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
        blocks = build_token_blocks(texts, "id", "text", F.lit(True), scratch)
        return _train(
            blocks,
            order,
            shard_tokens,
            scratch,
            ScratchTables(docs.sparkSession, "katz_model"),
        )[0]


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score all `docs`, marking non-training rows as `held_out`.

    Equivalent to `train_katz` followed by `KatzModel.score`, but reads the texts once and deletes the model afterwards.
    """
    with scratch_space(docs.sparkSession, "katz") as scratch:
        blocks = build_token_blocks(docs, id_col, text_col, is_training, scratch)
        model, encoded = _train(blocks, order, shard_tokens, scratch, scratch)
        return _score_documents(model, encoded, id_col, scratch)


def _train(
    blocks: DataFrame,
    max_order: int,
    shard_tokens: int,
    scratch: ScratchTables,
    model_store: ScratchTables,
) -> tuple[KatzModel, DataFrame]:
    """Return the trained model, with its tables saved in `model_store`, and the blocks encoded as token ids."""
    if max_order < 1:
        raise ValueError("The order must be at least 1")
    vocabulary = build_vocabulary(blocks, shard_tokens, model_store)
    encoded = vocabulary.encode(blocks, scratch)
    scratch.discard(blocks)
    exchange = vocabulary.table.exchange
    orders, hot_contexts = [], np.empty(0, np.int64)
    for n in range(1, max_order + 1):
        order = _NgramOrder(
            n,
            exchange.n_addresses,
            np.union1d(hot_contexts, _hash_ngrams(np.full((n - 1, 1), START))),
        )
        counts = _count_ngrams(
            encoded, order, exchange, busy_count=shard_tokens / HOT_CONTEXTS_PER_SHARD
        )
        counts = save_partitioned_by_address(counts, model_store)
        count_of_counts = counts.agg(
            *(
                F.zeroifnull(F.sum(F.col("n_by_count")[r]))
                for r in range(MAX_DISCOUNTED + 2)
            )
        )
        order = replace(order, discounts=good_turing_discounts(count_of_counts.first()))
        hot_contexts = counts.select(F.explode("frequent")).toArrow()[0].to_numpy()

        grams = counts.select("address", "grams")
        weights = save_partitioned_by_address(
            _compute_backoff_weights(grams, order, orders), model_store
        )
        order = _with_hot_context_weights(order, weights)
        shards = grams.join(
            weights.select("address", "contexts").hint("merge"), "address"
        )
        orders.append(
            (order, ShardedTable(shards, exchange, order.shard_of, order.answer))
        )
    return KatzModel(vocabulary, tuple(orders)), encoded


def _count_ngrams(
    blocks: DataFrame, order: _NgramOrder, exchange: Exchange, busy_count: float
) -> DataFrame:
    """Return each shard's n-gram counts, count-of-counts for low counts, and hashes of its `frequent` n-grams."""

    def count_block(block: pa.Table) -> tuple:
        training_positions = np.flatnonzero(
            np.repeat(
                get_list_values(block, "training"), get_list_values(block, "lengths")
            )
        )
        grams, inverse_indices = distinct_records(
            _ngrams_ending_at(block, training_positions, order.n)
        )
        return order.shard_of(grams), [*grams, np.bincount(inverse_indices)]

    def merge_counts(shard_key: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
        partial_counts = unpack_records(parcels["data"])
        grams, inverse_indices = distinct_records(partial_counts[:-1])
        counts = np.bincount(inverse_indices, partial_counts[-1]).astype(np.int64)
        return pa.table(
            {
                "address": shard_key,
                "grams": [pack([*grams, counts])],
                "n_by_count": to_list_array(
                    np.bincount(
                        counts[counts <= MAX_DISCOUNTED + 1],
                        minlength=MAX_DISCOUNTED + 2,
                    )
                ),
                "frequent": to_list_array(_hash_ngrams(grams[:, counts > busy_count])),
            }
        )

    shuffled_counts = shuffle_records(
        blocks.select("training", "lengths", "tokens"), exchange, count_block
    )
    return shuffled_counts.applyInArrow(merge_counts, _COUNTS_SCHEMA)


def _compute_backoff_weights(
    grams: DataFrame,
    order: _NgramOrder,
    lower_orders: Sequence[tuple[_NgramOrder, ShardedTable]],
) -> DataFrame:
    """Return each shard's context totals and backoff weights, plus its partial sums for hot contexts."""

    def aggregate_unigrams(shard: pa.Table) -> pa.Table:
        return _aggregate_contexts(order, shard, 0.0)

    if not lower_orders:
        return grams.groupBy("address").applyInArrow(
            aggregate_unigrams, _WEIGHTS_SCHEMA
        )
    lower_order, lower_table = lower_orders[-1]
    return lower_table.look_up(
        grams,
        lambda shard: unpack_records(shard["grams"])[1:-1],
        lambda shard, answers: _aggregate_contexts(
            order, shard, lower_order.factors(answers)[1]
        ),
        _WEIGHTS_SCHEMA,
    )


def _aggregate_contexts(
    order: _NgramOrder, shard: pa.Table, lower_order_probs: np.ndarray | float
) -> pa.Table:
    ngram_records = unpack_records(shard["grams"])
    counts = ngram_records[-1]
    starts = _context_starts(ngram_records[:-1])
    sums = {
        "total": np.add.reduceat(counts, starts),
        "freed": np.add.reduceat(counts - order.discounted(counts), starts),
        "lower": np.add.reduceat(
            np.broadcast_to(lower_order_probs, counts.shape), starts
        ),
    }
    totals, weights = _normalise(**sums)
    context_hashes = _hash_ngrams(ngram_records[:-2, starts])
    hot_context_sums = pa.record_batch({"context": context_hashes, **sums}).filter(
        order.find_busy(context_hashes) >= 0
    )
    contexts = [pack([totals, weights.view(np.int64)])]
    return pa.table(
        {
            "address": shard["address"],
            "contexts": contexts,
            "busy": to_list_array(hot_context_sums.to_struct_array()),
        }
    )


def _with_hot_context_weights(order: _NgramOrder, weights: DataFrame) -> _NgramOrder:
    sums = (
        weights.select(F.inline("busy"))
        .groupBy("context")
        .sum("total", "freed", "lower")
        .toArrow()
    )
    context_hashes, *sums = (column.to_numpy() for column in sums.columns)
    hot_totals = np.ones(len(order.busy), np.int64)
    hot_weights = np.ones(len(order.busy))
    hot_indices = order.find_busy(context_hashes)
    hot_totals[hot_indices], hot_weights[hot_indices] = _normalise(*sums)
    return replace(order, busy_totals=hot_totals, busy_weights=hot_weights)


def _normalise(
    total: np.ndarray, freed: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and backoff weight.

    `lower` is the lower-order probability mass of the words seen after the context.
    """
    pseudocount = freed == 0
    return total + pseudocount, (freed + pseudocount) / (total + pseudocount) / (
        1 - lower
    )


def _score_documents(
    model: KatzModel, blocks: DataFrame, id_col: str, scratch: ScratchTables
) -> DataFrame:
    """Score documents from the highest order down, resolving seen n-grams and applying backoff weights to the rest."""
    tokens = blocks.select("address", "lengths", "tokens")
    query_blocks = tokens
    for order, table in reversed(model.orders):
        backed_off = table.look_up(
            query_blocks,
            partial(_unscored_ngrams, order.n),
            partial(_apply_backoff, order),
            "address long, open binary, score array<double>",
        )
        running_scores = save_partitioned_by_address(backed_off, scratch).hint("merge")
        query_blocks = tokens.join(running_scores, "address")
    docs = blocks.join(running_scores, "address").select(
        F.inline(
            F.arrays_zip("ids", "training", "lengths", "n_known", "base_score", "score")
        )
    )
    scores = docs.select(
        F.col("ids").alias(id_col),
        (~F.col("training")).alias("held_out"),
        F.col("lengths").alias("n_tokens"),
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
    return materialize(scores, "scores")


def _unscored_positions(block: pa.Table) -> np.ndarray:
    """Return the positions of tokens not yet scored by a higher-order n-gram."""
    return (
        unpack_records(block["open"])[0]
        if "open" in block.column_names
        else np.arange(get_list_values(block, "lengths").sum())
    )


def _unscored_ngrams(n: int, block: pa.Table) -> np.ndarray:
    return _ngrams_ending_at(block, _unscored_positions(block), n)


def _apply_backoff(
    order: _NgramOrder, block: pa.Table, answers: np.ndarray
) -> pa.Table:
    positions = _unscored_positions(block)
    lengths = get_list_values(block, "lengths")
    is_seen, factors = order.factors(answers)
    previous_score = (
        get_list_values(block, "score") if "score" in block.column_names else 0.0
    )
    score = previous_score + np.bincount(
        offsets_to_segment_ids(lengths_to_offsets(lengths))[positions],
        np.log10(factors),
        len(lengths),
    )
    return pa.table(
        {
            "address": block["address"],
            "open": [pack([positions[~is_seen]])],
            "score": to_list_array(score),
        }
    )


def _ngrams_ending_at(block: pa.Table, positions: np.ndarray, n: int) -> np.ndarray:
    (tokens,), offsets = unpack_records(block["tokens"]), lengths_to_offsets(
        get_list_values(block, "lengths")
    )
    padded = np.insert(tokens, np.repeat(offsets[:-1], n - 1), START)
    start_positions = positions + (n - 1) * offsets_to_segment_ids(offsets)[positions]
    return np.array([padded[shift:].take(start_positions) for shift in range(n)])


def _context_starts(sorted_grams: np.ndarray) -> np.ndarray:
    """Return the start index of each context. All unigrams share the empty context."""
    return run_starts(np.zeros(sorted_grams.shape[1], bool), *sorted_grams[:-1])


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(grams.shape[1], np.uint64)
    for token_ids in grams:
        hashes += token_ids.view(np.uint64)
        hashes *= ROLLING_HASH_BASE
    return hashes.view(np.int64)
