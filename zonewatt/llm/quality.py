"""Text quality rules based on repetition coverage: the fraction of a text in duplicate n-grams and lines.

The metrics follow Rae et al. (2021), appendix A.1. Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import (
    ROLLING_HASH_BASE,
    TokenizedBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    split_words,
    text_bytes,
)
from zonewatt.llm.batches import sanitize_text, with_computed_columns

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept. Percentages are of word characters unless the name says otherwise.

    Short n-grams repeat naturally in prose, especially in long texts, so their thresholds are lenient.
    """

    min_words: int = 20
    repeat_words_percent: int = 30
    ngram_percent: Mapping[int, int] = field(
        default_factory=lambda: {2: 80, 3: 55, 4: 45, 6: 40, 10: 35}
    )
    line_percent: int = 30
    symbols_per_100_words: int = 25


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, computed over the full text, and a pass/fail result to every row of `docs`.

    Words are split on ASCII whitespace, and characters are counted as code points within words. Adds these columns:

    - `n_words`, `word_chars` and `n_symbols` (the number of characters that are in `SYMBOLS`);
    - `n_dup_lines` and `dup_line_chars`: non-blank lines that duplicate an earlier line, and their character count;
    - `n_repeat_words`: words covered by a window of `REPEAT_WINDOW` words that occurs at least twice in the text;
    - `dup_<n>gram_chars` for each n in `thresholds`: characters covered by any occurrence of a repeated n-gram;
    - `base_failed`: too few words or too many repeated words; `reason`: the first failed rule; `kept`: all rules pass.

    Null or empty text has no words and fails. Duplicate rows get the same result. Other columns pass through, nulls
    included, unless a new column of the same name overwrites them. Empty input returns an empty DataFrame.
    """
    lengths = sorted(thresholds.ngram_percent)
    if lengths and lengths[0] < 2:
        raise ValueError("An n-gram has at least two words")
    metrics_schema = ", ".join(
        f"{name} long"
        for name in (*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths))
    )
    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.repeat_words_percent * F.col("n_words")
    rules = {
        "too_short": too_short,
        "repeated_words": too_repetitive,
        "repeated_lines": _exceeds_threshold("dup_line_chars", thresholds.line_percent),
        **{
            f"repeated_{n}grams": _exceeds_threshold(
                f"dup_{n}gram_chars", thresholds.ngram_percent[n]
            )
            for n in lengths
        },
        "symbols": 100 * F.col("n_symbols")
        > thresholds.symbols_per_100_words * F.col("n_words"),
    }
    reason = F.coalesce(*(F.when(failed, name) for name, failed in rules.items()))
    metrics_df = with_computed_columns(
        docs,
        sanitize_text(text_col),
        partial(_compute_metrics, lengths),
        metrics_schema,
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "kept": F.isnull(reason),
            "reason": reason,
        }
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return evaluate_quality(wrapped_df, thresholds).filter("kept").select("row.*")


def _exceeds_threshold(char_count_col: str, percent: int) -> Column:
    return 100 * F.col(char_count_col) > percent * F.col("word_chars")


def _compute_metrics(lengths: list[int], texts: pa.Array) -> list[np.ndarray]:
    """Compute each text's `_COUNT_COLUMNS`, followed by its repeated n-gram character count for each n in `lengths`."""
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.codes]
    )
    covered_words, covered_chars = {}, {}
    for n, positions in _find_repeated_ngrams(
        words, text_ids, max([REPEAT_WINDOW, *lengths])
    ):
        ends = positions + n
        # Clip each window's start to the previous window's end to avoid double-counting overlaps.
        starts = np.maximum(positions, np.concatenate([[0], ends])[:-1])
        covered_words[n] = _sum_by_text(text_ids[positions], ends - starts, len(texts))
        covered_chars[n] = _sum_by_text(
            text_ids[positions], char_offsets[ends] - char_offsets[starts], len(texts)
        )
    data, offsets = text_bytes(texts)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    return [
        np.diff(words.offsets),
        np.diff(char_offsets[words.offsets]),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        n_dup_lines,
        covered_words[REPEAT_WINDOW],
        dup_line_chars,
        *(covered_chars[n] for n in lengths),
    ]


def _find_repeated_ngrams(
    words: TokenizedBatch, text_ids: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 2 to `max_n` with the start positions of the n-grams that repeat within their text.

    Each step extends the rolling hash by one word. An n-gram can only repeat if its prefix does, so few candidates
    remain after the first step.
    """
    word_hashes = mix64(text_ids << 32 | words.codes)
    positions = np.arange(len(text_ids))
    hashes = word_hashes
    words_remaining = words.offsets[text_ids + 1] - positions
    for n in range(2, max_n + 1):
        in_bounds = words_remaining[positions] >= n
        positions = positions[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[positions + n - 1]
        order = np.argsort(hashes)
        equal_to_next = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_repeated = np.zeros(len(positions), bool)
        is_repeated[order[equal_to_next]] = is_repeated[order[equal_to_next + 1]] = True
        positions = positions[is_repeated]
        hashes = hashes[is_repeated]
        yield n, positions


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the word characters in them."""
    lines = pc.split_pattern(texts, "\n")
    text_ids = offsets_to_segment_ids(lines.offsets.to_numpy())
    _, first_indices = np.unique(
        text_ids << 32 | lines.values.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    dup_indices = np.delete(np.arange(len(text_ids)), first_indices)
    words = split_words(lines.values.take(dup_indices))
    n_chars = np.diff(
        lengths_to_offsets(pc.utf8_length(words.distinct).to_numpy()[words.codes])[
            words.offsets
        ]
    )
    return _sum_by_text(text_ids[dup_indices], n_chars > 0, len(texts)), _sum_by_text(
        text_ids[dup_indices], n_chars, len(texts)
    )


def _sum_by_text(text_ids: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount(text_ids, values, n_texts).astype(np.int64)
