"""Exact Jaccard self-join on word shingles, using a pigeonhole join of parity sketches (see `parity_sketch`).

1. Deduplicate documents with identical shingle sets into a single *node*.
2. Join sketches on their blocking keys, band by band. Each sketch keeps only its rarest keys, as many as the
   pigeonhole principle requires, so boilerplate shared by many documents does not generate candidate pairs.
3. Assign nodes that share a blocking key to a *cell*, identified by the smallest sketch id with that key. Similar
   nodes are then compared a few times rather than once per shared key.
4. Split each cell into *tiles* of bounded size. Each task compares the sketches of a tile pair and verifies the
   candidate pairs. When computing connected components, it returns only a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import byte_slices, run_starts, mix64, text_bytes
from zonewatt.llm.batches import (
    select_one_per_key,
    sanitize_text,
    with_computed_columns,
)
from zonewatt.llm.parcels import PARCEL_SCHEMA, Exchange, unpack_records
from zonewatt.llm.parity_sketch import (
    ShingleSets,
    SimilarityConfig,
    compute_blocking_keys,
    build_shingle_sets,
    verified_links,
)
from zonewatt.operators.components import symmetrise_edges, connected_components
from zonewatt.operators.skew import join_lookup, top_n_per_key
from zonewatt.workspace import ScratchTables, materialize, scratch_space

SHARD_SHINGLES = 2_000_000
TILE_SHINGLES = 500_000
# Minimum weight of a shingle set, which caps the number of sets per tile.
MIN_SET_WEIGHT = 500


class _TiledCorpus(NamedTuple):
    """Input rows with record ids, deduplicated nodes, their cell and tile assignments, and the tiled nodes' shingle sets."""

    records: DataFrame
    nodes: DataFrame
    tiled: DataFrame
    sets: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id`, `component_size`, `kept` and `text_hash` for each row of `docs`.

    Rows are grouped into connected components of the similarity graph, with no false negatives. Shingles are compared
    by 64-bit hash. `component_id` is the smallest id in the component (nulls sort last), and exactly one row with that
    id is marked `kept`. Null or empty texts have no shingles and match nothing, including each other. Duplicate rows
    match like any identical texts, and each gets an output row. Other columns are not read. Empty input returns an
    empty result.
    """
    with scratch_space(docs.sparkSession, "near_copies") as scratch:
        corpus = _build_tiled_corpus(
            docs.select(id_col, sanitize_text(text_col)),
            similarity,
            tile_shingles,
            scratch,
        )
        node_components = scratch.save(
            _with_component(
                corpus.nodes,
                _find_components(corpus, similarity, tile_shingles, scratch),
            )
        )
        component_stats = node_components.groupBy("component").agg(
            F.min("first").alias("head"), F.sum("n_rows").alias("component_size")
        )
        stats_by_digest = join_lookup(
            node_components.select("digest", "component"),
            component_stats,
            ["component"],
        )
        result = corpus.records.join(stats_by_digest, "digest").select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.col("head.id").alias("component_id"),
            "component_size",
            (F.col("record") == F.col("head.record")).alias("kept"),
            "text_hash",
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with their original columns unchanged."""
    representatives = find_near_duplicates(
        docs.select(id_col, text_col).toDF("id", "text"), similarity, "id"
    ).filter("kept")
    join_key = F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )
    return select_one_per_key(
        docs, join_key, representatives.select(F.struct("id", "text_hash"))
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return similar pairs as `id`, `other_id` and `equal`. Edge cases are handled as in `find_near_duplicates`.

    Among rows with the same shingle set, the one with the smallest id is the representative and forms an `equal` pair
    with each of the others. Each pair of similar representatives is listed once. A large cluster of near-duplicates
    produces very many pairs, so prefer `find_near_duplicates` when connected components are sufficient.
    """
    with scratch_space(docs.sparkSession, "links") as scratch:
        corpus = _build_tiled_corpus(
            docs.select(id_col, sanitize_text(text_col)),
            similarity,
            tile_shingles,
            scratch,
        )
        tile_pairs = _assign_tile_pairs(
            corpus.tiled.withColumn("component", F.col("node")), F.col("n_tiles")
        )
        edges = _compare_tile_pairs(tile_pairs, corpus.sets, similarity, spanning=False)
        node_pairs = (
            edges.select(F.least("node", "other"), F.greatest("node", "other"))
            .toDF("node", "other")
            .distinct()
        )
        representative_ids = corpus.nodes.select("node", "first.id")
        id_pairs = node_pairs.join(representative_ids, "node").join(
            representative_ids.toDF("other", "other_id"), "other"
        )
        exact_duplicates = corpus.records.join(corpus.nodes, "digest").filter(
            "record != first.record"
        )
        similar_pairs = id_pairs.selectExpr("id", "other_id", "false AS equal")
        return materialize(
            similar_pairs.union(exact_duplicates.selectExpr("first.id", "id", "true")),
            "links",
        )


def _build_tiled_corpus(
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchTables,
) -> _TiledCorpus:
    fingerprint_fn = partial(_fingerprint_shingle_sets, similarity)
    fingerprinted = with_computed_columns(
        texts.toDF("id", "text"),
        F.col("text"),
        fingerprint_fn,
        "n_shingles long, digest binary",
    )
    indexed = fingerprinted.withColumns(
        {"record": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")}
    )
    dedup_key = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.hex("record").cast("binary")
    )
    records = scratch.save(indexed.withColumn("digest", dedup_key))
    nodes = records.groupBy("digest", "n_shingles").agg(
        F.min("record").alias("node"),
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "record")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    nodes = scratch.save(nodes)
    cell_members = scratch.save(_assign_cells(records, nodes, similarity, scratch))
    cells = (
        cell_members.groupBy("cell")
        .agg(_n_tiles(tile_shingles), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    tiled = scratch.save(
        join_lookup(cell_members, cells, ["cell"], "inner").withColumn(
            "tile", _tile_id()
        )
    )
    candidate_texts = records.select(F.col("record").alias("node"), "text").join(
        tiled.select("node").distinct(), "node"
    )
    shingle_sets = with_computed_columns(
        candidate_texts,
        F.col("text"),
        partial(_encode_sets, similarity),
        "shingles binary",
    ).drop("text")
    return _TiledCorpus(records, nodes, tiled, scratch.save(shingle_sets))


def _fingerprint_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> list:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingle_sets.member(i).tobytes())
        for i in range(len(texts))
    ]
    return [np.diff(shingle_sets.offsets), pa.array(digests, pa.binary())]


def _assign_cells(
    records: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return (`node`, `cell`, `weight`) assignments such that any two similar nodes share a cell."""
    n_shards = math.ceil(
        (records.agg(F.sum("n_shingles")).first()[0] or 1) / SHARD_SHINGLES
    )
    exchange = Exchange(2 * n_shards)
    parcels = records.select("record", "digest", "text").mapInArrow(
        partial(_shuffle_keys, similarity, exchange, n_shards), PARCEL_SCHEMA
    )
    shared_keys = scratch.save(
        exchange.deliver(parcels).applyInArrow(
            _find_shared_keys, "key long, sketch long, spare long"
        )
    )
    key_stats = shared_keys.groupBy("key").agg(
        F.count("*").alias("n_sharing"), F.min("sketch").alias("cell")
    )
    # Keys unique to one sketch are the rarest, so the surplus (`spare`) keys to drop are all among the shared keys.
    keys_by_frequency = F.sort_array(
        F.collect_set(F.struct("n_sharing", "key", "cell"))
    ).alias("blocks")
    required_cells = F.slice(
        "blocks.cell",
        1,
        F.greatest(F.size("blocks") - F.col("spare"), F.lit(0)).cast("int"),
    )
    return (
        join_lookup(shared_keys, key_stats, ["key"], "inner")
        .groupBy("sketch", "spare")
        .agg(keys_by_frequency)
        .select(
            F.shiftright("sketch", 1).alias("node"),
            F.explode(F.array_distinct(required_cells)).alias("cell"),
        )
        .join(
            nodes.select(
                "node", F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT)).alias("weight")
            ),
            "node",
        )
    )


def _shuffle_keys(
    similarity: SimilarityConfig,
    exchange: Exchange,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each distinct key in a batch to its shard, and all occurrences of repeated keys to one overflow shard.

    A key appears more than once in some shard if and only if two sketches share it, and hot keys do not cause skew.
    """
    for batch in batches:
        batch = batch.sort_by("record")
        batch = batch.take(
            np.unique(
                batch["digest"].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )[1]
        )
        keys, sketch_ids, _ = entries = compute_blocking_keys(
            build_shingle_sets(batch["text"], similarity.shingle_words), similarity
        )
        sketch_ids[:] = 2 * batch["record"].to_numpy()[sketch_ids // 2] + sketch_ids % 2
        is_first, is_repeated = _occurrence_masks(keys)
        overflow_shard = n_shards + mix64(sketch_ids[:1]).view(np.int64) % n_shards
        yield from exchange.wrap(
            keys[is_first] % n_shards, entries[:, is_first]
        ).to_batches()
        yield from exchange.wrap(
            np.repeat(overflow_shard, is_repeated.sum()), entries[:, is_repeated]
        ).to_batches()


def _find_shared_keys(parcels: pa.Table) -> pa.Table:
    entries = unpack_records(parcels["data"])
    return pa.table(
        list(entries.compress(_occurrence_masks(entries[0])[1], axis=1)),
        ["key", "sketch", "spare"],
    )


def _occurrence_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct key, and all occurrences of repeated keys."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    is_first = np.zeros(len(keys), bool)
    is_repeated = np.ones(len(keys), bool)
    is_first[sort_indices[starts]] = True
    is_repeated[sort_indices[starts[np.diff(starts, append=len(keys)) == 1]]] = False
    return is_first, is_repeated


def _find_components(
    corpus: _TiledCorpus,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge.

    The first pass compares adjacent tiles, which connects even a huge cluster of near-duplicates in linear time. In
    the second pass, only outliers (nodes outside their cell's largest component) are compared against every tile.
    """

    def compute_spanning_forests(tile_pairs: DataFrame) -> DataFrame:
        return scratch.save(
            symmetrise_edges(
                _compare_tile_pairs(tile_pairs, corpus.sets, similarity, spanning=True)
            )
        )

    last_pair_id = F.greatest(F.col("n_tiles") - 2, F.lit(0))
    adjacent_pair_ids = F.sequence(
        F.greatest(F.col("tile") - 1, F.lit(0)), F.least("tile", last_pair_id)
    )
    edges = compute_spanning_forests(
        corpus.tiled.withColumn("component", F.col("node")).withColumn(
            "meeting", F.explode(adjacent_pair_ids)
        )
    )
    components = scratch.save(connected_components(edges, scratch))
    pending_members = corpus.tiled.filter("n_tiles > 2").select(
        "cell", "node", "weight"
    )
    if pending_members.isEmpty():
        return components
    new_edges = compute_spanning_forests(
        _assign_remaining_tile_pairs(
            scratch.save(_with_component(pending_members, components)), tile_shingles
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges), scratch)
    )


def _assign_remaining_tile_pairs(
    cell_members: DataFrame, tile_shingles: int
) -> DataFrame:
    """Re-tile each cell with its outliers first, and pair each outlier tile with every tile in the cell."""
    component_weights = cell_members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = top_n_per_key(
        component_weights, ["cell"], [F.desc("weight"), "component"], 1
    ).selectExpr("cell", "component AS main")
    flagged = join_lookup(cell_members, largest_components, ["cell"]).withColumn(
        "stray", F.col("component") != F.col("main")
    )
    tile_counts = flagged.groupBy("cell", "stray").agg(_n_tiles(tile_shingles))
    cells = tile_counts.groupBy("cell").agg(
        F.sum(F.when(F.col("stray"), F.col("n_tiles"))).alias("n_stray"),
        F.sum("n_tiles").alias("n_all"),
    )
    is_outlier = F.col("stray")
    n_outlier_tiles = F.col("n_stray")
    n_total_tiles = F.col("n_all")
    tiled = (
        join_lookup(flagged, cells.filter(n_outlier_tiles > 0), ["cell"], "inner")
        .withColumn(
            "n_tiles",
            F.when(is_outlier, n_outlier_tiles).otherwise(
                n_total_tiles - n_outlier_tiles
            ),
        )
        .withColumn(
            "tile", F.when(is_outlier, 0).otherwise(n_outlier_tiles) + _tile_id()
        )
    )
    return _assign_tile_pairs(
        tiled, F.when(is_outlier, n_total_tiles).otherwise(n_outlier_tiles)
    )


def _assign_tile_pairs(tiled: DataFrame, n_paired_tiles: Column) -> DataFrame:
    """Pair each node's tile with the first `n_paired_tiles` tiles of its cell, storing the pair id in `meeting`."""
    exploded = tiled.withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1))
    )
    return exploded.withColumn(
        "meeting", F.shiftleft(F.least("tile", "met"), 32) + F.greatest("tile", "met")
    )


def _compare_tile_pairs(
    tile_pairs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    def find_edges(tile_pair: pa.Table) -> pa.Table:
        data, offsets = text_bytes(tile_pair["shingles"].combine_chunks())
        candidate_sets = ShingleSets(data.view(np.uint64), offsets // 8)
        index_pairs = list(
            verified_links(
                candidate_sets, tile_pair["component"].to_numpy(), similarity, spanning
            )
        )
        endpoints = tile_pair["node"].to_numpy()[
            np.array(index_pairs, np.int64).reshape(-1, 2)
        ]
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    groups = (
        tile_pairs.select("cell", "meeting", "node", "component")
        .join(shingle_sets, "node")
        .groupBy("cell", "meeting")
    )
    return groups.applyInArrow(find_edges, "node long, other long")


def _n_tiles(tile_shingles: int) -> Column:
    return F.least(F.count("*"), F.ceil(F.sum("weight") / tile_shingles)).alias(
        "n_tiles"
    )


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("n_tiles"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _encode_sets(similarity: SimilarityConfig, texts: pa.Array) -> list[pa.Array]:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    return [
        byte_slices(
            shingle_sets.hashes, shingle_sets.offsets * shingle_sets.hashes.itemsize
        )
    ]
