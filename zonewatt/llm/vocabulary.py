"""Encode a corpus as blocks of word ids, using a sharded vocabulary that scales to any number of words.

A block is a single row holding a few megabytes of whole documents. Words are identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import hash_strings, lengths_to_offsets, split_words
from zonewatt.llm.batches import (
    BATCH_BYTES,
    coalesce_batches,
    prepare_workers,
    sanitize_text,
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
from zonewatt.session import get_shuffle_partitions
from zonewatt.workspace import ScratchTables

# Reserved ids for the start-of-text and out-of-vocabulary tokens. Word ids begin at FIRST_WORD.
START, UNKNOWN, FIRST_WORD = range(3)


def build_token_blocks(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    is_training: Column,
    scratch: ScratchTables,
) -> DataFrame:
    """Tokenize `docs` into blocks. Each document becomes its ASCII-lowercased words followed by an end token.

    `ids`, `training` and `lengths` have one element per document. `words` packs the hash and training count of the
    block's distinct tokens, and `codes` packs each token's index into `words`.
    """
    prepare_workers(docs.sparkSession)
    training = F.coalesce(is_training, F.lit(False)).alias("training")
    texts = docs.select(
        F.col(id_col).alias("id"), training, sanitize_text(text_col).alias("text")
    )
    ids_ddl = f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    blocks = texts.mapInArrow(
        _tokenize_batches,
        f"{ids_ddl}, training array<boolean>, lengths array<long>, words binary, codes binary",
    )
    keyed_blocks = blocks.withColumn("address", F.monotonically_increasing_id())
    # Repartition first to avoid writing a separate small file for nearly every block.
    return save_partitioned_by_address(
        keyed_blocks.repartition(get_shuffle_partitions(docs.sparkSession), "address"),
        scratch,
    )


def save_partitioned_by_address(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Save blocks or shards by `address`, co-partitioned with the records that are shuffled to them."""
    return scratch.save_partitioned(
        df, "address", get_shuffle_partitions(df.sparkSession)
    )


def get_list_values(block: pa.Table, col_name: str) -> np.ndarray:
    """Return the values of a block's list column as a NumPy array."""
    return block[col_name][0].values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap `values` in a single-row list array for use as a block column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of ids and counts for the `n_words` distinct tokens among `n_tokens` training tokens."""

    table: ShardedTable
    n_tokens: int
    n_words: int

    def encode(self, blocks: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Encode blocks as ids in `tokens`, adding each document's `n_known` and add-one smoothed `base_score`."""
        denominator = self.n_tokens + self.n_words + 1

        def encode_block(block: pa.Table, entries: np.ndarray) -> pa.Table:
            (ids, counts), (codes,) = entries, unpack_records(block["codes"])
            doc_starts = lengths_to_offsets(get_list_values(block, "lengths"))[:-1]
            new_columns = {
                "n_known": to_list_array(
                    np.add.reduceat(np.sign(counts)[codes], doc_starts)
                ),
                "base_score": to_list_array(
                    np.add.reduceat(
                        np.log10((counts + 1) / denominator)[codes], doc_starts
                    )
                ),
                "tokens": [pack([ids[codes]])],
            }
            return pa.table(
                {name: block[name] for name in passthrough_schema.names} | new_columns
            )

        passthrough_schema = blocks.drop("words", "codes").schema.toNullable()
        schema = f"{passthrough_schema.toDDL()}, n_known array<long>, base_score array<double>, tokens binary"
        encoded = self.table.look_up(
            blocks,
            lambda block: unpack_records(block["words"])[:1],
            encode_block,
            schema,
        )
        return save_partitioned_by_address(encoded, scratch)


def build_vocabulary(
    blocks: DataFrame, tokens_per_shard: int, store: ScratchTables
) -> Vocabulary:
    """Build the training documents' vocabulary, with one shard per `tokens_per_shard` tokens in the full corpus."""
    doc_lengths = blocks.select(F.inline(F.arrays_zip("lengths", "training")))
    n_total, n_training = doc_lengths.agg(
        F.sum("lengths"), F.sum(F.when(F.col("training"), F.col("lengths")))
    ).first()
    exchange = Exchange(math.ceil((n_total or 1) / tokens_per_shard))
    get_shard = partial(_get_word_shard, exchange.n_addresses)

    def partition_training_words(block: pa.Table) -> tuple:
        words = unpack_records(block["words"])
        words = words[:, words[1] > 0]
        return get_shard(words), words

    def assign_word_ids(shard_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        records = unpack_records(group["data"])
        hashes, inverse_indices = distinct_records(records[:1])
        counts = np.bincount(inverse_indices, records[1]).astype(np.int64)
        # Frequent words get small ids, which compress well. Ids are interleaved across shards.
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = FIRST_WORD + ranks * exchange.n_addresses + shard_key[0].as_py()
        return pa.table(
            {
                "address": shard_key,
                "n_words": [len(ids)],
                "words": [pack([*hashes, ids, counts])],
            }
        )

    vocab_df = shuffle_records(
        blocks.select("words"), exchange, partition_training_words
    ).applyInArrow(assign_word_ids, "address long, n_words long, words binary")
    shards = save_partitioned_by_address(vocab_df, store)
    n_words = shards.agg(F.sum("n_words")).first()[0]
    return Vocabulary(
        ShardedTable(shards, exchange, get_shard, _lookup_ids_and_counts),
        n_training or 0,
        n_words or 0,
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in coalesce_batches(batches, BATCH_BYTES):
        words = split_words(pc.ascii_lower(docs["text"]).combine_chunks())
        # The end token is the empty string, so it cannot clash with a real word.
        hashes = np.append(
            hash_strings(words.distinct), hash_strings(pa.array([""]))
        ).view(np.int64)
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        lengths = np.diff(words.offsets) + 1
        counts = np.bincount(
            codes[np.repeat(docs["training"].to_numpy(), lengths)],
            minlength=len(hashes),
        )
        yield pa.record_batch(
            {
                "ids": to_list_array(docs["id"].combine_chunks()),
                "training": to_list_array(docs["training"].combine_chunks()),
                "lengths": to_list_array(lengths),
                "words": [pack([hashes, counts])],
                "codes": [pack([codes])],
            }
        )


def _get_word_shard(n_shards: int, words: np.ndarray) -> np.ndarray:
    return words[0] % n_shards


def _lookup_ids_and_counts(shard: pa.Table, hashes: np.ndarray) -> list[np.ndarray]:
    words = unpack_records(shard["words"], 3)
    indices = find_records(words[:1], hashes)
    return [np.append(words[1], UNKNOWN)[indices], np.append(words[2], 0)[indices]]
