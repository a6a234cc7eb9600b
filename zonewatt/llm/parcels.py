"""Compressed shuffle for small integer records, at a scale of about one record per word of a corpus.

As Spark rows, these records take several times the space of the text. Each task therefore batches its records by
destination address into compressed *parcels*, which Spark shuffles and groups. Within a task, records are held in a
two-dimensional int64 array of shape (n_fields, n_records).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from zonewatt.llm.arrays import run_starts, mix64

PARCEL_SCHEMA = "address long, data binary"
FAN_OUT = 1024


def pack(fields: Sequence[np.ndarray]) -> bytes:
    """Compress records one byte plane at a time. Non-decreasing fields are delta-encoded."""
    n_records, headers, planes = len(fields[0]), [], []
    for field in fields:
        field = np.ascontiguousarray(field, np.int64)
        is_sorted = n_records > 0 and bool((field[1:] >= field[:-1]).all())
        base = field[0] if is_sorted else 0
        if is_sorted:
            field = np.concatenate([[0], field[1:] - field[:-1]])
        width = (int(field.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        headers += [width, is_sorted, base]
        planes += [
            field.view(np.uint8)[byte_index::8].copy() for byte_index in range(width)
        ]
    header = np.array([len(fields), n_records, *headers], np.int64)
    stream = _compressor().compressobj(header.nbytes + len(planes) * n_records)
    # Flush each plane as a separate block so that it gets its own entropy coding.
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in [header, *planes]
    ]
    return b"".join([*blocks, stream.flush()])


def unpack_records(packed: pa.Array | pa.ChunkedArray, n_fields: int = 0) -> np.ndarray:
    """Decompress and concatenate the records in a column. An empty column returns shape (`n_fields`, 0)."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [
        _unpack_payload(decompressor.decompress(value.as_buffer())) for value in packed
    ]
    return np.concatenate(parts, axis=1) if parts else np.empty((n_fields, 0), np.int64)


def distinct_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records in ascending order, and the index of each input record among them."""
    unique_indices, inverse = _dense_rank(
        _encode_sort_keys(records, bits=64 - records.shape[1].bit_length())
    )
    return records.take(unique_indices, axis=1), inverse


def find_records(sorted_records: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query record in the ascending `sorted_records`, or -1 if it is not found."""
    sorted_keys, query_keys = np.split(
        _encode_sort_keys(np.concatenate([sorted_records, queries], axis=1)),
        [sorted_records.shape[1]],
    )
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(
        (indices < len(sorted_keys))
        & (np.append(sorted_keys, 0)[indices] == query_keys),
        indices,
        -1,
    )


@dataclass(frozen=True)
class Exchange:
    """Routes records to about `n_addresses` destination addresses.

    Each task writes at most `fan_out` parcels, which keeps them large. If there are more addresses than that, records
    pass through relay stages, each of which partitions them by another factor of `fan_out`.
    """

    n_addresses: int
    fan_out: int = FAN_OUT

    def wrap(
        self, addresses: np.ndarray, fields: Sequence[np.ndarray], n_ranges: int = 1
    ) -> pa.Table:
        """Partition a task's records by address and compress them into parcels."""
        n_ranges *= self.fan_out
        n_relays = math.ceil(self.n_addresses / n_ranges)
        if n_relays > 1:
            addresses, fields = (mix64(addresses) % n_ranges).astype(np.int64), [
                *fields,
                addresses,
            ]
        order = _stable_argsort(addresses)
        starts = run_starts(addresses[order])
        parts = np.split(np.asarray(fields).take(order, axis=1), starts, axis=1)[1:]
        targets = addresses[order[starts]]
        if n_relays > 1:
            # The sum is independent of record order, so a retried task picks the same relay.
            part_hashes = mix64(np.array([part.sum() for part in parts], np.int64))
            targets += n_ranges * (part_hashes % n_relays).astype(np.int64)
        return pa.table(
            {"address": targets, "data": pa.array(map(pack, parts), pa.binary())}
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels produced by `wrap` and group them by their final `address`."""
        n_ranges = self.fan_out
        while n_ranges < self.n_addresses:
            parcels = self._relay(parcels, n_ranges)
            n_ranges *= self.fan_out
        return parcels.groupBy("address")

    def _relay(self, parcels: DataFrame, n_ranges: int) -> DataFrame:
        def forward(received: pa.Table) -> pa.Table:
            records = unpack_records(received["data"])
            return self.wrap(records[-1], records[:-1], n_ranges)

        return parcels.groupBy("address").applyInArrow(forward, PARCEL_SCHEMA)


def shuffle_records(
    df: DataFrame, exchange: Exchange, build_records: Callable[[pa.Table], tuple]
) -> GroupedData:
    """Shuffle records by address. `build_records` maps each single row to the addresses and fields of its records."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from exchange.wrap(
                    *build_records(pa.table(batch.slice(row_index, 1)))
                ).to_batches()

    return exchange.deliver(df.mapInArrow(pack_rows, PARCEL_SCHEMA))


@dataclass(frozen=True)
class ShardedTable:
    """A distributed lookup table with one row per shard `address`.

    `shard_of` maps keys to shard addresses, and `answer` looks up the values of keys in a shard's row. A shard that
    was never written is passed as an empty table.
    """

    shards: DataFrame
    exchange: Exchange
    shard_of: Callable[[np.ndarray], np.ndarray]
    answer: Callable[[pa.Table, np.ndarray], Sequence[np.ndarray]]

    def look_up(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.Table], np.ndarray],
        combine: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Combine each row of `df`, which must have a unique `address`, with the values looked up for its keys.

        Keys are deduplicated per row, so a hot key costs its shard one request per row. Only requests and responses
        are shuffled if both sides are bucketed by address. A row without keys gets no fields.
        """
        exchange = self.exchange
        shard_of = self.shard_of
        lookup_values = self.answer

        def build_requests(row: pa.Table) -> tuple:
            keys, _ = distinct_records(extract_keys(row))
            return shard_of(keys), [
                *keys,
                np.full(keys.shape[1], row["address"][0].as_py()),
            ]

        def handle_requests(
            address: tuple[pa.Scalar, ...], shard: pa.Table, parcels: pa.Table
        ) -> pa.Table:
            requests = unpack_records(parcels["data"], 1)
            values = lookup_values(shard, requests[:-1]) if parcels.num_rows else []
            return exchange.wrap(
                requests[-1], [*values, np.full(requests.shape[1], address[0].as_py())]
            )

        def merge_responses(row: pa.Table, parcels: pa.Table) -> pa.Table:
            keys, inverse = distinct_records(extract_keys(row))
            responses = unpack_records(parcels["data"], 1)
            # Each shard returns its responses in request order.
            response_indices = np.empty(keys.shape[1], np.int64)
            response_indices[_stable_argsort(shard_of(keys))] = _stable_argsort(
                responses[-1]
            )
            return combine(row, responses[:-1].take(response_indices[inverse], axis=1))

        responses_df = (
            self.shards.groupBy("address")
            .cogroup(shuffle_records(df, exchange, build_requests))
            .applyInArrow(handle_requests, PARCEL_SCHEMA)
        )
        # Re-alias the columns to avoid self-join ambiguity, since `df` is also in the lineage of the responses.
        aliased_df = df.select([F.col(name).alias(name) for name in df.columns])
        return (
            aliased_df.groupBy("address")
            .cogroup(exchange.deliver(responses_df))
            .applyInArrow(merge_responses, schema)
        )


@cache
def _compressor() -> zstandard.ZstdCompressor:
    """Return a compressor with minimal match search, since byte planes have skewed values but few repeated sequences."""
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6, write_content_size=True
    )
    return zstandard.ZstdCompressor(compression_params=params)


def _unpack_payload(data: bytes) -> np.ndarray:
    n_fields, n_records = np.frombuffer(data, np.int64, 2).tolist()
    widths, delta_flags, bases = (
        np.frombuffer(data, np.int64, 3 * n_fields, 16).reshape(n_fields, 3).T.tolist()
    )
    planes = iter(
        np.frombuffer(data, np.uint8, offset=16 + 24 * n_fields).reshape(
            sum(widths), n_records
        )
    )
    records = np.zeros((n_fields, n_records), np.int64)
    for field, width, is_delta_encoded, base in zip(
        records, widths, delta_flags, bases
    ):
        for byte_index in range(width):
            field.view(np.uint8)[byte_index::8] = next(planes)
        if is_delta_encoded:
            field[:] = np.cumsum(field) + base
    return records


def _encode_sort_keys(records: np.ndarray, bits: int = 63) -> np.ndarray:
    """Encode records as integer sort keys, within `bits` bits if possible. Only single-field records may be negative."""
    keys = records[0] if len(records) else np.zeros(records.shape[1], np.int64)
    for field in records[1:]:
        radix = int(field.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > 2**bits:
            keys = _dense_rank(keys)[1]
        keys = keys * radix + field
    return keys


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the dense rank of every key."""
    index_bits = len(keys).bit_length()
    if int(keys.view(np.uint64).max(initial=0)).bit_length() + index_bits <= 64:
        # Sorting values with their index packed into the low bits is several times faster than an argsort.
        order = np.sort(
            (keys << index_bits | np.arange(len(keys))).view(np.uint64)
        ).view(np.int64)
        sorted_keys = order >> index_bits
        order &= 2**index_bits - 1
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def _stable_argsort(addresses: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Addresses have low cardinality, and NumPy sorts small integers in linear time."""
    encoded = pa.array(addresses).dictionary_encode()
    ranks = np.argsort(np.argsort(encoded.dictionary.to_numpy())).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return np.argsort(ranks[encoded.indices.to_numpy()], kind="stable")
