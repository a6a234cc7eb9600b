"""Shingle sets and parity sketches: the per-task computations of the Jaccard similarity join.

Each shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are XORed, so their Hamming
distance is at most the size of the sets' symmetric difference, which is bounded by the similarity threshold. By the
pigeonhole principle, sketches of similar sets split into more blocks than that bound must share an identical block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonewatt.llm.arrays import (
    ROLLING_HASH_BASE,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    mix64,
    split_words,
)

# Blocks are wide enough to avoid chance collisions in a large corpus. Only their set bits are stored.
BLOCK_BITS = 2**32
# Multiplier on the block count required by the pigeonhole principle, so the most frequent blocks can be pruned.
EXTRA_BLOCKS = 2
MIN_BLOCKS = 16
MIN_BAND = 8
# Hamming distances are computed on sketches XOR-folded to this many bits per shingle. Folding preserves the bound.
FOLDED_BITS = 8


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit shingle hashes, where set i is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def member(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage is from 1 to 100"
            )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of the given size."""
        return 100 * size // self.percent


def build_shingle_sets(texts: pa.Array, n: int) -> ShingleSets:
    """Hash the distinct `n`-word shingles of each ASCII-lowercased text. A shorter non-empty text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries and short texts fill a whole shingle.
    padded = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(words.offsets[1:], n - 1),
        0,
    )
    rolling_hashes = padded
    for step in range(1, n):
        rolling_hashes = rolling_hashes[:-1] * ROLLING_HASH_BASE + padded[step:]
    offsets = lengths_to_offsets(np.maximum(n_words - n + 1, n_words > 0))
    set_ids = offsets_to_segment_ids(offsets)
    shifts = words.offsets + (n - 1) * np.arange(len(offsets)) - offsets
    hashes = mix64(rolling_hashes[np.arange(len(set_ids)) + shifts[set_ids]])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = run_starts(set_ids, hashes)
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_blocking_keys(
    sets: ShingleSets, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a (`key`, `sketch`, `spare`) record for each non-empty block. Equal blocks have equal keys.

    Sets are banded by size, and the band determines the number of blocks. Set i has sketch 2i in its own band, and
    sketch 2i + 1 in the next band if it can match a set there. Under any global key ordering, each sketch can drop its
    last `spare` keys and still share a key with every matching set (prefix filtering). A sketch with too few blocks
    for the pigeonhole principle gets an extra fallback key, shared by all such sketches in its band.
    """
    sizes = np.diff(sets.offsets)
    max_match_sizes = similarity.largest_partner(sizes)
    band_limits = [MIN_BAND]
    while len(band_limits) < 2 or band_limits[-2] < sizes.max(initial=0):
        band_limits.append(
            max(2 * band_limits[-1], similarity.largest_partner(band_limits[-1]))
        )
    band_limits = np.array(band_limits)
    n_blocks = np.maximum(
        MIN_BLOCKS,
        EXTRA_BLOCKS * (similarity.max_distance(band_limits, band_limits) + 1),
    ).astype(np.uint64)
    base_bands = np.searchsorted(band_limits, sizes)
    records = []
    # A set that cannot match a larger set can only match its exact duplicates.
    for band_offset, has_sketch in enumerate(
        [max_match_sizes > sizes, max_match_sizes > band_limits[base_bands]]
    ):
        bands = base_bands + band_offset
        hashes = sets.hashes[np.repeat(has_sketch, sizes)]
        set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes * has_sketch))
        blocks = (
            hashes // BLOCK_BITS * n_blocks[bands][set_ids] // (2**64 // BLOCK_BITS)
        ).view(np.int64)
        starts = run_starts(set_ids, blocks)
        set_ids = set_ids[starts]
        block_hashes = np.bitwise_xor.reduceat(mix64(hashes % BLOCK_BITS), starts)
        keys = mix64(block_hashes) + mix64(blocks[starts] << 8 | bands[set_ids])
        n_required = (
            similarity.max_distance(
                sizes, np.minimum(max_match_sizes, band_limits[bands])
            )
            + 1
        )
        n_spare = np.bincount(set_ids, minlength=len(sizes)) - n_required
        sparse_ids = np.flatnonzero(has_sketch & (n_spare < 0))
        records.append(
            [
                keys.view(np.int64),
                2 * set_ids + band_offset,
                np.maximum(n_spare, 0)[set_ids],
            ]
        )
        records.append(
            [bands[sparse_ids], 2 * sparse_ids + band_offset, np.zeros_like(sparse_ids)]
        )
    return np.concatenate(records, axis=1)


def compute_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Return the sketches as rows of 64-bit words, XOR-folded to a common width."""
    n_words = int(np.diff(sets.offsets).max()) * FOLDED_BITS // 64 + 1
    bits = (sets.hashes % BLOCK_BITS % (64 * n_words)).view(np.int64)
    folded = np.zeros((len(sets.offsets) - 1) * n_words, np.int64)
    np.bitwise_xor.at(
        folded,
        offsets_to_segment_ids(sets.offsets) * n_words + bits // 64,
        1 << bits % 64,
    )
    return folded.view(np.uint64).reshape(-1, n_words)


def verified_links(
    sets: ShingleSets,
    components: np.ndarray,
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int]]:
    """Yield matching pairs of sets from different `components`, or only a spanning forest of them if `spanning`.

    Exact Jaccard similarity is checked only for pairs whose sketches are within the Hamming distance bound.
    """
    sizes = np.diff(sets.offsets)
    sketches = compute_folded_sketches(sets)
    components = components.copy()
    for left in range(len(sizes) - 1):
        candidates = (
            left + 1 + np.flatnonzero(components[left + 1 :] != components[left])
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            distances <= similarity.max_distance(sizes[left], sizes[candidates])
        ].tolist():
            if components[right] != components[left]:
                overlap = len(
                    np.intersect1d(
                        sets.member(left), sets.member(right), assume_unique=True
                    )
                )
                if 100 * overlap >= similarity.percent * (
                    sizes[left] + sizes[right] - overlap
                ):
                    yield left, right
                    if spanning:
                        components[components == components[right]] = components[left]
