"""Best-fit packing of documents into training sequences (Ding et al., 2024), refined by swaps between sequences.

Only documents longer than a sequence are split. The search uses only chunk lengths and runs on randomly assigned
groups of bounded size, so no single source or cluster of duplicates can cause task skew.
"""

import math
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import byte_slices, lengths_to_offsets, offsets_to_segment_ids
from zonewatt.llm.batches import (
    prepare_workers,
    sanitize_text,
    with_computed_columns,
    temp_column_name,
)
from zonewatt.llm.bin_search import best_fit_decreasing, improve_by_swaps
from zonewatt.llm.bpe import codec_for, read_tokenizer_definition
from zonewatt.workspace import ScratchTables, materialize, scratch_space

SEQUENCE_TOKENS = 2048
CHUNKS_PER_GROUP = 25_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `capacity` tokens (the first may be shorter).

    Each output row has the document id, the zero-based chunk index `piece`, its `start` within the document, its
    `length`, and its token `ids` as little-endian 32-bit integers. A null or empty text yields one chunk containing
    only `end_id`. Every input row is treated as a document, even if its id is null or duplicated. Other columns are
    not read. Empty input returns an empty DataFrame.
    """
    chunk_batch = partial(
        _tokenize_and_chunk, read_tokenizer_definition(tokenizer_file), end_id, capacity
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return with_computed_columns(texts, F.col("text"), chunk_batch, schema).select(
        F.col("id").alias(id_col), F.inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Bin-pack `chunks` into sequences, adding each row's `sequence_id` and its `offset` within that sequence.

    Each sequence is filled contiguously from 0 to at most `capacity`. A task packs about `group_pieces` chunks.
    Underfilled sequences are regrouped and repacked for as long as each iteration halves the number of chunks in them.

    Rows whose `length` is null or outside 1 to `capacity` get a null sequence and offset. Duplicate rows are assigned
    separately, and the placement among chunks of equal length is unspecified. Other columns pass through, but existing
    `sequence_id` and `offset` columns are overwritten.
    """
    prepare_workers(chunks.sparkSession)
    item_col = temp_column_name()
    with scratch_space(chunks.sparkSession, "packing") as scratch:
        indexed = chunks.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
        indexed = scratch.save(indexed)
        lengths = indexed.select(
            F.col(item_col).alias("item"), F.col("length").cast("long")
        )
        assignments = (
            _assign_sequences(lengths, capacity, group_pieces, scratch)
            .drop("length")
            .withColumnRenamed("item", item_col)
        )
        return materialize(
            indexed.join(assignments, item_col, "left").drop(item_col), "packed"
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_chunks` output into one row per `sequence_id`, with its token `ids` and chunk start `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _tokenize_and_chunk(
    definition: str, end_id: int, capacity: int, texts: pa.Array
) -> list[pa.Array]:
    encoded = codec_for(definition).encode(texts)
    token_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], end_id).astype(
        "<u4"
    )
    n_tokens = np.diff(token_offsets) + 1
    chunk_offsets = lengths_to_offsets(-(-n_tokens // capacity))
    lengths = np.full(chunk_offsets[-1], capacity)
    lengths[chunk_offsets[:-1]] = (n_tokens - 1) % capacity + 1
    starts = lengths_to_offsets(lengths)
    first_chunk = chunk_offsets[offsets_to_segment_ids(chunk_offsets)]
    columns = {
        "piece": (np.arange(len(lengths)) - first_chunk).astype(np.int32),
        "start": starts[:-1] - starts[first_chunk],
        "length": lengths,
        "ids": byte_slices(token_ids, starts * token_ids.itemsize),
    }
    return [
        pa.ListArray.from_arrays(
            chunk_offsets, pa.record_batch(columns).to_struct_array()
        )
    ]


def _assign_sequences(
    lengths: DataFrame, capacity: int, group_pieces: int, scratch: ScratchTables
) -> DataFrame:
    """Return each `item` that fits, with its `length`, `sequence_id` and `offset`. A sequence's id is its first item."""
    singletons = lengths.withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    assigned = singletons.filter(F.col("length") == capacity)
    pending = singletons.filter(F.col("length").between(1, capacity - 1))
    n_pending = pending.count()
    for iteration in count():
        n_groups = max(1, math.ceil(n_pending / group_pieces))
        repacked = scratch.save(_repack_groups(pending, n_groups, capacity, iteration))
        if n_groups == 1:
            break
        pending = repacked.filter(~F.col("full"))
        n_before = n_pending
        n_pending = pending.count()
        if iteration and 2 * n_pending > n_before:
            break
        assigned = assigned.union(repacked.filter("full").drop("full"))
    return assigned.union(repacked.drop("full"))


def _repack_groups(
    chunks: DataFrame, n_groups: int, capacity: int, iteration: int
) -> DataFrame:
    """Hash whole sequences into groups and repack each group. The first iteration starts from best-fit decreasing."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("item", "ascending")])
        if iteration:
            sequences = group.group_by("sequence_id", use_threads=False).aggregate(
                [("length", "list")]
            )
            bins = sequences["length_list"].to_pylist()
        else:
            bins = best_fit_decreasing(group["length"].to_pylist(), capacity)
        return _assign_items_to_bins(
            group["item"].to_numpy(), improve_by_swaps(bins, capacity), capacity
        )

    bucketed = chunks.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(iteration), "sequence_id"), F.lit(n_groups))
    )
    schema = "item long, length long, sequence_id long, offset long, full boolean"
    return bucketed.groupBy("group").applyInArrow(pack_group, schema)


def _assign_items_to_bins(
    sorted_items: np.ndarray, bins: list[list[int]], capacity: int
) -> pa.Table:
    """Match each length in `bins` to an item of that length. `sorted_items` must be in ascending order of length."""
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    items = np.empty_like(lengths)
    items[np.argsort(lengths, kind="stable")] = sorted_items
    bin_offsets = lengths_to_offsets(np.array([len(slots) for slots in bins]))
    token_offsets = lengths_to_offsets(lengths)
    bin_ids = offsets_to_segment_ids(bin_offsets)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_offsets[bin_ids]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
            "full": np.diff(token_offsets[bin_offsets])[bin_ids] == capacity,
        }
    )
