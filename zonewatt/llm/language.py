"""Two-stage language identification (Goutte, Léger and Carpuat, 2014): predict the family, then the language.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed byte n-grams. Each classifier
is fitted by a single task on a bounded sample. Prediction runs on full texts within each partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.arrays import text_bytes
from zonewatt.llm.batches import prepare_workers, sanitize_text, with_computed_columns
from zonewatt.operators.skew import top_n_per_key

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Any unlisted label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca co es fr gl it la oc pt rm ro sc",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sd si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "ln rw sn sw xh zu",
}
SAMPLE_TEXTS = 1000
MAX_LANGUAGES = 1000
MAX_CLASSIFIERS = 4096

FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4
# Augment each sampled text with excerpts of these character lengths to improve accuracy on short texts.
EXCERPT_CHARS = (12, 40, 160)
PENALTY, EPOCHS = 1.0, 8
# Slope of the logistic function that maps a margin to a score. A margin of 1 scores 0.95.
SCORE_SLOPE = 3.0

_N_FEATURES = 2**FEATURE_BITS
# Chunk size in bytes for counting n-grams in long texts.
_CHUNK_SIZE = 2**18
_NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


class _OneVsOneGroup(NamedTuple):
    """One-vs-one classifiers for the classes in `options`, stored in `combinations` order starting at column `first`."""

    options: tuple[str, ...]
    first: int

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and the score of that class's minimum margin.

        The class with the most votes is chosen, with ties broken by the largest minimum margin.
        """
        n_classes = len(self.options)
        pos_class, neg_class = np.triu_indices(n_classes, 1)
        pairwise_margins = np.full((len(margins), n_classes, n_classes), np.inf)
        pairwise_margins[:, pos_class, neg_class] = margins[
            :, self.first : self.first + len(pos_class)
        ]
        pairwise_margins[:, neg_class, pos_class] = -pairwise_margins[
            :, pos_class, neg_class
        ]
        scores = 0.5 + 0.5 * np.tanh(SCORE_SLOPE / 2 * pairwise_margins.min(axis=2))
        predictions = np.argmax(2 * (pairwise_margins > 0).sum(axis=2) + scores, axis=1)
        return predictions, scores[np.arange(len(margins)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-one group across families, plus one within each family. Each column of `weights` is a binary SVM."""

    family: _OneVsOneGroup
    languages: tuple[_OneVsOneGroup, ...]
    weights: np.ndarray

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `family`, `lang_pred` and a `score` from 0 to 1 to each row of `docs`, based only on its full text.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no
        languages. Ties go to the first label in order. Duplicate rows get the same prediction. Other columns pass
        through unchanged, including nulls, but any column named like an output column is replaced. Empty input
        returns an empty result.
        """
        return with_computed_columns(
            docs,
            sanitize_text(text_col),
            self._label,
            "family string, lang_pred string, score double",
        )

    def _label(self, texts: pa.Array) -> list:
        families, labels = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_indices):
            features = _extract_features(texts.take(valid_indices))
            margins = np.array(
                [
                    values @ self.weights.take(indices, axis=0)
                    for indices, values in features
                ]
            )
            family_ids, scores[valid_indices] = self.family.decide(margins)
            families[valid_indices] = np.array(self.family.options, object)[family_ids]
            for family_id in np.unique(family_ids):
                in_family = family_ids == family_id
                lang_group = self.languages[family_id]
                lang_ids, lang_scores = lang_group.decide(margins[in_family])
                labels[valid_indices[in_family]] = np.array(lang_group.options, object)[
                    lang_ids
                ]
                scores[valid_indices[in_family]] *= lang_scores
        return [pa.array(families, pa.string()), pa.array(labels, pa.string()), scores]


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit the pairwise classifiers, each on at most `sample_texts` distinct texts per class, sampled by hash.

    Rows with a null label or no letters are dropped, and duplicates count once. The model is serialised with every
    task, so more than `MAX_LANGUAGES` labels or `MAX_CLASSIFIERS` classifiers (64 KiB each) raises `ValueError`.
    """
    prepare_workers(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    examples = examples.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("draw", F.xxhash64("text"))
    lang_counts = (
        examples.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    # Hashes are uniform over the int64 range, so these thresholds keep about 1.5 times the required sample size.
    sample_fractions = {
        lang: (1.5 * sample_texts + 30) / n_texts for lang, n_texts in lang_counts
    }
    hash_thresholds = {
        lang: min(int(fraction * 2**64), 2**64 - 1) - 2**63
        for lang, fraction in sample_fractions.items()
    }

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family = defaultdict(list)
    for lang in hash_thresholds:
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    class_pairs = list(combinations(langs_by_family.values(), 2))
    lang_groups = []
    for languages in langs_by_family.values():
        lang_groups.append(_OneVsOneGroup(tuple(languages), len(class_pairs)))
        class_pairs += [
            ([pos_lang], [neg_lang])
            for pos_lang, neg_lang in combinations(languages, 2)
        ]
    if len(hash_thresholds) > MAX_LANGUAGES or len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"Column {lang_col} has too many labels, or too few of them are given a family"
        )
    weights = _fit_pairwise_classifiers(
        examples, class_pairs, hash_thresholds, sample_texts
    )
    return LanguageModel(
        _OneVsOneGroup(tuple(langs_by_family), 0), tuple(lang_groups), weights
    )


def fit_svm(
    features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Each example is a sparse (indices, values) vector. The two classes get equal total weight regardless of their size.
    """
    weights = np.zeros(_N_FEATURES + 1, np.float32)
    duals = [0.0] * len(labels)
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    upper_bounds = (PENALTY * len(labels) / (2 * class_sizes)).tolist()
    squared_norms = [float(values @ values) for _, values in features]
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)).tolist():
            (indices, values), label = features[i], labels[i]
            slack = 1 - label * float(weights[indices] @ values)
            new_dual = min(
                max(duals[i] + slack / squared_norms[i], 0.0), upper_bounds[i]
            )
            if new_dual != duals[i]:
                weights[indices] += label * (new_dual - duals[i]) * values
                duals[i] = new_dual
    return weights


def _fit_pairwise_classifiers(
    examples: DataFrame,
    class_pairs: list[tuple],
    hash_thresholds: dict[str, int],
    sample_texts: int,
) -> np.ndarray:
    """Fit one SVM per class pair, where each class is a list of languages, and return their weights as columns."""
    weights = np.zeros((_N_FEATURES + 1, len(class_pairs)), np.float32)
    if not class_pairs:
        return weights
    assignments = [
        (lang, classifier_id, label, max(1, sample_texts // len(class_langs)))
        for classifier_id, class_pair in enumerate(class_pairs)
        for label, class_langs in zip((1, -1), class_pair)
        for lang in class_langs
    ]
    assignments = examples.sparkSession.createDataFrame(
        pa.table(list(zip(*assignments)), ["lang", "machine", "sign", "quota"])
    )
    hash_threshold = F.map_from_arrays(
        F.lit(list(hash_thresholds)), F.lit(list(hash_thresholds.values()))
    )[F.col("lang")]
    sample = top_n_per_key(
        examples.filter(F.col("draw") <= hash_threshold), ["lang", "draw"], ["draw"], 1
    ).drop("place")
    training_data = (
        top_n_per_key(sample, ["lang"], ["draw"], sample_texts)
        .join(F.broadcast(assignments), "lang")
        .filter("place <= quota")
    )
    fitted = training_data.repartition(len(class_pairs), "machine").groupBy("machine")
    fitted = fitted.applyInArrow(_fit_classifier, "machine long, weights binary")
    for classifier_id, weight_bytes in fitted.collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _fit_classifier(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("sign", "ascending")])
    texts = sample["text"].to_pylist()
    excerpts = [
        text[max(0, len(text) - length) // 2 :][:length]
        for length in EXCERPT_CHARS
        for text in texts
    ]
    labels = np.tile(sample["sign"].to_numpy(), 1 + len(EXCERPT_CHARS))
    weights = fit_svm(
        list(_extract_features(pa.array(texts + excerpts, pa.large_string()))), labels
    )
    return pa.table({"machine": sample["machine"][:1], "weights": [weights.tobytes()]})


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse (indices, values) vector per text: square roots of relative n-gram frequencies, plus a bias term."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = _NON_LETTER_TO_SPACE[data]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        padded = np.concatenate(
            [[0x20], letters[start:end], [0x20]], dtype=np.uint8, casting="unsafe"
        )
        symbols = padded[np.append(True, (padded[1:] != 0x20) | (padded[:-1] != 0x20))]
        chunks = (
            symbols[i : i + _CHUNK_SIZE + MAX_NGRAM_LENGTH - 1]
            for i in range(0, len(symbols), _CHUNK_SIZE)
        )
        counts = reduce(np.add, map(_count_ngrams, chunks))
        indices = np.flatnonzero(counts > 0)
        frequencies = counts[indices] / counts[indices].sum()
        yield np.append(indices, _N_FEATURES).astype(np.uint16), np.append(
            np.sqrt(frequencies), 0.1
        ).astype(np.float32)


def _count_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return hashed feature counts for the n-grams that start in the first `_CHUNK_SIZE` symbols."""
    ngrams = [symbols.astype(np.uint32)]
    for n in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | symbols[n:])
    # Fibonacci hashing: multiplying by 2^32 divided by the golden ratio spreads the n-grams across the high bits.
    hashed = np.concatenate([values[:_CHUNK_SIZE] for values in ngrams]) * np.uint32(
        0x9E3779B1
    )
    return np.bincount(hashed >> 32 - FEATURE_BITS, minlength=_N_FEATURES)
