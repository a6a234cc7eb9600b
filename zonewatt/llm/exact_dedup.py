"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Records are spilled to shared storage and hash-partitioned into buckets. A bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full texts, so hash collisions cannot cause false matches. Oversized
buckets are spilled again and repartitioned with a new hash until all of them fit.

Hash partitioning cannot split duplicates of a single text. To handle this skew, each task deduplicates locally before
spilling, and oversized buckets are salted across several tasks, so a hot key shrinks at every level of recursion.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import coalesce_batches, select_one_per_key, prepare_workers
from zonewatt.workspace import ScratchTables, materialize, scratch_space

BUCKET_BYTES = 16 * 2**20
# Per-record memory overhead in a table, excluding the text.
RECORD_BYTES = 200
# A bucket with this many records always counts as fitting, whatever their size, so that the recursion terminates.
MIN_BUCKET_RECORDS = 8


def find_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for every row of `docs`.

    Rows with byte-identical text form a duplicate group, with null treated as empty. Exactly one row per group is
    marked `kept`: the one with the largest id, which is the group's `keep_id`. Null ids sort lowest. Fully identical
    rows are each counted and returned, and only one is kept. Other columns are not read. Empty input yields an empty
    DataFrame.
    """
    prepare_workers(docs.sparkSession)
    content = _content(text_col)
    records = docs.select(
        F.monotonically_increasing_id().alias("record"),
        F.col(id_col).alias("id"),
        F.sha2(content, 256).alias("digest"),
        F.least(
            F.length(content) + RECORD_BYTES, F.lit(bucket_bytes // MIN_BUCKET_RECORDS)
        ).alias("bytes"),
        F.lit(1).cast("long").alias("copies"),
        content.alias("content"),
    )
    with scratch_space(docs.sparkSession, "spill") as scratch:
        groups_df = _resolve(records, bucket_bytes, scratch, depth=0).select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("record") == F.col("keeper")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
        return materialize(groups_df, "copies")


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that `find_duplicates` marks as `kept`, with their original columns unchanged."""
    deduped_df = find_duplicates(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "text", bucket_bytes
    ).filter("kept")
    join_key = F.struct(
        F.col(id_col).alias("id"), F.sha2(_content(text_col), 256).alias("text_sha256")
    )
    return select_one_per_key(
        docs, join_key, deduped_df.select(F.struct("id", "text_sha256"))
    )


def find_first_occurrences(
    hashes: Sequence[int], contents: Sequence, order: Sequence[int]
) -> np.ndarray:
    """Map each record to the index of the first record in `order` with the same content.

    Uses a linear-probing hash table with a load factor of at most 0.5.
    """
    mask = 2 ** (2 * len(hashes)).bit_length() - 1
    slots = [None] * (mask + 1)
    first_indices = np.arange(len(hashes))
    for idx in order:
        slot = hashes[idx] & mask
        while (existing_idx := slots[slot]) is not None:
            if (
                hashes[existing_idx] == hashes[idx]
                and contents[existing_idx] == contents[idx]
            ):
                first_indices[idx] = existing_idx
                break
            slot = (slot + 1) & mask
        else:
            slots[slot] = idx
    return first_indices


def _content(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def _resolve(
    records: DataFrame, bucket_bytes: int, scratch: ScratchTables, depth: int
) -> DataFrame:
    """Return each `record` with its `id`, `digest`, and its duplicate group's `keeper`, `keep_id` and `group_size`."""
    spill_schema = records.schema.toNullable().add("local_keeper", "long")
    spill_df = scratch.save(
        records.mapInArrow(partial(_deduplicate_locally, bucket_bytes), spill_schema)
    )
    representatives_df = spill_df.filter(F.col("record") == F.col("local_keeper")).drop(
        "local_keeper"
    )
    n_buckets = math.ceil(
        2 * (representatives_df.agg(F.sum("bytes")).first()[0] or 1) / bucket_bytes
    )
    bucketed_df = representatives_df.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(depth), "digest"), F.lit(n_buckets))
    )
    loads_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.sum("bytes") / bucket_bytes).alias("load")
    )
    oversized_df, n_oversized = scratch.save_counted(loads_df.filter(F.col("load") > 1))

    within_limit_df = (
        bucketed_df.join(oversized_df, "bucket", "left_anti")
        if n_oversized
        else bucketed_df
    )
    result_schema = f"record long, keeper long, keep_id {records.schema['id'].dataType.simpleString()}, group_size long"
    resolved_df = within_limit_df.groupBy("bucket").applyInArrow(
        _deduplicate_bucket, result_schema
    )
    if n_oversized:
        salted_df = bucketed_df.join(oversized_df, "bucket").repartition(
            "bucket", F.pmod(F.xxhash64("record"), F.col("load"))
        )
        sorted_df = salted_df.sortWithinPartitions("digest").select(records.columns)
        resolved_df = resolved_df.union(
            _resolve(sorted_df, bucket_bytes, scratch, depth + 1).select(
                resolved_df.columns
            )
        )
    members_df = spill_df.select("record", "id", "digest", "local_keeper")
    return members_df.join(
        resolved_df.withColumnRenamed("record", "local_keeper"), "local_keeper"
    )


def _select_representatives(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the index of its group's representative and the number of input rows in the group."""
    hashes = [int(digest[:15], 16) for digest in records["digest"].to_pylist()]
    priority_order = pc.sort_indices(
        records, [("id", "descending"), ("record", "ascending")]
    ).to_pylist()
    representatives = find_first_occurrences(hashes, records["content"], priority_order)
    return (
        representatives,
        np.bincount(representatives, records["copies"].to_numpy()).astype(np.int64)[
            representatives
        ],
    )


def _deduplicate_locally(
    bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each record a `local_keeper` within its coalesced batch and set the content of duplicates to null."""
    for records in coalesce_batches(batches, bucket_bytes, MIN_BUCKET_RECORDS):
        representatives, group_sizes = _select_representatives(records)
        columns = dict(zip(records.column_names, records.columns)) | {
            "copies": group_sizes,
            "content": pc.if_else(
                representatives == np.arange(len(representatives)),
                records["content"],
                None,
            ),
            "local_keeper": records["record"].take(representatives),
        }
        yield from pa.table(columns).to_batches()


def _deduplicate_bucket(records: pa.Table) -> pa.Table:
    representatives, group_sizes = _select_representatives(records)
    id_columns = {
        "keeper": records["record"].take(representatives),
        "keep_id": records["id"].take(representatives),
    }
    return pa.table(
        {"record": records["record"], **id_columns, "group_size": group_sizes}
    )
