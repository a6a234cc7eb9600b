"""Byte-level byte-pair encoding and decoding (Sennrich et al., 2016; Radford et al., 2019).

The vocabulary is loaded from a tokenizer JSON file. Encoding and decoding run per partition, without a shuffle.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from zonewatt.llm.arrays import byte_slices, text_bytes
from zonewatt.llm.batches import sanitize_text, with_computed_columns

# Limits for the per-worker token id cache: maximum number of text chunks and maximum bytes per chunk.
MEMO_CHUNKS, MEMO_CHUNK_BYTES = 500_000, 32

_REMOVED = -1
# The vocabulary maps these bytes to the same code points, and all other bytes to code points from U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize `text_col` and return `docs` with the token ids in `ids_col`.

    No special tokens are inserted and no truncation or padding is applied. An added token that appears in the text
    maps to its single id. Null or empty text yields an empty array. Duplicate rows and other columns, including their
    nulls, are preserved, and an existing `ids_col` is replaced. Empty input yields an empty DataFrame.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [codec_for(definition).encode(texts)],
        f"`{ids_col}` array<int>",
    )


def decode_ids(
    docs: DataFrame,
    tokenizer_file: str,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode `ids_col` and return `docs` with the text in `text_col`, which is replaced if it exists.

    Null ids, unknown ids and null arrays decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    ids = F.coalesce(F.col(ids_col), F.array())
    return with_computed_columns(
        docs,
        ids,
        lambda batch: [codec_for(definition).decode(batch)],
        f"`{text_col}` string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded`, like `encode_texts` followed by `decode_ids` but with one Python worker per task."""
    definition = read_tokenizer_definition(tokenizer_file)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec_for(definition).encode(texts)
        return [ids, codec_for(definition).decode(ids)]

    return with_computed_columns(
        docs, sanitize_text(text_col), round_trip, "ids array<int>, decoded string"
    )


def read_tokenizer_definition(tokenizer_file: str) -> str:
    """Read a tokenizer file and validate that it is plain byte-level BPE. The JSON is serialized with the tasks."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported) or not _BYTE_OF_CHARACTER.keys() <= model["vocab"].keys():
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


class BytePairCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        self._id_of_byte = {
            byte: vocab[character] for character, byte in _BYTE_OF_CHARACTER.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        # Use the format's own pre-tokenizer, because which characters are letters depends on the Unicode version.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        bytes_by_id = {
            token_id: _token_to_bytes(token) for token, token_id in vocab.items()
        }
        bytes_by_id |= {token_id: content for content, token_id in self._added.items()}
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )
        self._memo_chunks = pa.array([], pa.binary())
        self._memo_ids = pa.array([], pa.list_(pa.int32()))

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        The symbols form a doubly linked list, and a heap holds the rank and position of each mergeable pair. Heap
        entries invalidated by a merge are deleted lazily: they are skipped when popped.
        """
        get_rank = self._ranks.get
        # The trailing sentinel is adjacent to both ends, at index -1 and at index len(word).
        symbols = [*map(self._id_of_byte.get, word), _REMOVED]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] = merged = self._merged[rank]
            symbols[right] = _REMOVED
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            if (rank := get_rank((symbols[prev_pos[left]], merged))) is not None:
                heappush(heap, (rank, prev_pos[left]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _REMOVED]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct chunk in the batch is encoded once, unless it is cached."""
        data, offsets = text_bytes(texts)
        boundaries = self._chunk_offsets(data, offsets)
        chunks = pa.concat_arrays(
            [self._memo_chunks, byte_slices(data, boundaries)]
        ).dictionary_encode()
        n_cached = len(self._memo_chunks)
        new_ids = map(
            self._encode_chunk,
            chunks.dictionary[n_cached:].to_numpy(zero_copy_only=False),
        )
        ids_by_chunk = pa.concat_arrays(
            [self._memo_ids, pa.array(new_ids, self._memo_ids.type)]
        )
        used_indices = chunks.indices[n_cached:]
        self._remember(chunks.dictionary, ids_by_chunk, used_indices.to_numpy())
        ids = ids_by_chunk.take(used_indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text by concatenating the bytes of its tokens."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = text_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        list_offsets = id_lists.offsets.to_numpy()
        raw_texts = byte_slices(
            data, offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(
            [text.decode("utf-8", "replace") for text in raw_texts], pa.string()
        )

    def _chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets no token can span: where a space follows a visible character or punctuation follows a word."""
        visible = data > 0x20
        visible[1:] &= ~_IS_MULTIBYTE_SPACE_BYTE[data[:-1]]
        alphanumeric = _IS_ALPHANUMERIC[data]
        space = (data == 0x20) | (data == 0x0A)
        punctuation = (data > 0x20) & (data < 0x7F) & ~alphanumeric
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (visible[:-1] & space[1:]) | (
            alphanumeric[:-1] & punctuation[1:]
        )
        is_boundary[offsets] = True
        for start, end in pairwise(offsets.tolist()):
            for match in self._added_pattern.finditer(data.data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[[match.start(), match.end()]] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        if chunk in self._added:
            return [self._added[chunk]]
        text = chunk.decode()
        if text.removeprefix(" ").isalpha():
            return self.merge(chunk)
        return [
            token_id
            for word, _ in self._split_words(text)
            for token_id in self.merge(_token_to_bytes(word))
        ]

    def _remember(
        self, chunks: pa.Array, ids: pa.ListArray, used_indices: np.ndarray
    ) -> None:
        """Update the LRU cache, retaining the most recently used short chunks."""
        is_unused = np.ones(len(chunks), bool)
        is_unused[used_indices] = False
        by_recency = np.argsort(is_unused, kind="stable")
        retained = by_recency[
            pc.binary_length(chunks).to_numpy()[by_recency] <= MEMO_CHUNK_BYTES
        ][:MEMO_CHUNKS]
        self._memo_chunks, self._memo_ids = chunks.take(retained), ids.take(retained)


@lru_cache(maxsize=1)
def codec_for(definition: str) -> BytePairCodec:
    """Return the codec for a tokenizer definition, built once per worker and reused across tasks."""
    return BytePairCodec(definition)


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_BYTE_OF_CHARACTER.get, token))
