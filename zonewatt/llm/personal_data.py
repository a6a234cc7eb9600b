"""PII pseudonymisation: replaces personal data with realistic surrogates that keep the text readable.

The mapping from entities to surrogates is one-to-one and consistent across the corpus. Only documents that contain
PII are shuffled, and the entity-to-surrogate mapping table is deleted afterwards.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import sanitize_text, with_computed_columns
from zonewatt.llm.entities import PREFILTER_PATTERN, find_entities
from zonewatt.llm.surrogates import PERMUTED_KINDS, SurrogateGenerator, match_format
from zonewatt.operators.skew import top_n_per_key
from zonewatt.workspace import ScratchTables, materialize, scratch_space

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


def pseudonymise_pii(
    docs: DataFrame, secret: str | bytes, text_col: str = "text"
) -> DataFrame:
    """Replace PII throughout each text with surrogates, adding their count `n_entities` and their spans `entities`.

    Replaces names, dates of birth, street, e-mail and IP addresses, phone, card, account and social security numbers,
    and secrets. Names keep their gender and script, dates their year, and numbers their format, with valid check
    digits. Anyone with the `secret` can test guesses of the original values, so protect it like the original data.
    `docs` is scanned twice.

    Texts without entities, including nulls, are unchanged. Duplicate rows are preserved, other columns pass through
    unchanged (including nulls), and existing `n_entities` and `entities` columns are overwritten. Empty input returns
    an empty DataFrame.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    generator = SurrogateGenerator(
        secret.encode() if isinstance(secret, str) else secret
    )
    wrapped = docs.select(
        F.struct("*").alias("row"), sanitize_text(text_col).alias("text")
    )
    with_mentions = with_computed_columns(
        wrapped, F.col("text"), _find_mentions, f"mentions {_MENTIONS_SCHEMA}"
    )
    clean_docs = with_mentions.filter(F.size("mentions") == 0).select(
        "row", F.array().cast(_SPANS_SCHEMA).alias("entities")
    )
    with scratch_space(docs.sparkSession, "entities") as scratch:
        row_without_text = F.col("row").withField(f"`{text_col}`", F.lit(""))
        pii_docs = with_mentions.filter(F.size("mentions") > 0)
        pii_docs = scratch.save(
            pii_docs.withColumns(
                {"row": row_without_text, "record": F.monotonically_increasing_id()}
            )
        )
        distinct_entities = F.array_distinct(
            F.arrays_zip(F.col("mentions.kind"), F.col("mentions.value"))
        )
        doc_entities = pii_docs.select(
            "record", F.inline(distinct_entities).alias("kind", "value")
        )
        surrogates = assign_surrogates(
            doc_entities.select("kind", "value").distinct(), generator, scratch
        )
        surrogate_list = F.collect_list(F.struct("kind", "value", "surrogate")).alias(
            "chosen"
        )
        with_surrogates = pii_docs.join(
            doc_entities.join(surrogates, ["kind", "value"])
            .groupBy("record")
            .agg(surrogate_list),
            "record",
        )
        rewritten = with_computed_columns(
            with_surrogates,
            F.struct("text", "mentions", "chosen"),
            _replace_mentions_batch,
            f"text string, entities {_SPANS_SCHEMA}",
        )
        rewritten = rewritten.select(
            F.col("row").withField(f"`{text_col}`", F.col("text")).alias("row"),
            "entities",
        )
        rewritten = materialize(rewritten, "rewritten")
    row_with_count = F.col("row").withField(
        "n_entities", F.size("entities").cast("long")
    )
    return (
        clean_docs.union(rewritten)
        .select(row_with_count.withField("entities", F.col("entities")).alias("row"))
        .select("row.*")
    )


def assign_surrogates(
    entities: DataFrame, inventor: SurrogateGenerator, scratch: ScratchTables
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that is not itself an entity in the corpus.

    On a collision, the first entity keeps the surrogate and the rest retry. Only values of the `PERMUTED_KINDS`, which
    are not identifying on their own, may be used as surrogates for each other.
    """
    pending = originals = scratch.save(entities)
    is_permuted = F.col("kind").isin(*PERMUTED_KINDS)
    reserved = originals.filter(~is_permuted).select(F.col("value").alias("surrogate"))
    assigned = None
    for attempt in count():
        generate_batch = partial(_generate_candidates, inventor, attempt)
        candidates = with_computed_columns(
            pending, F.struct("kind", "value"), generate_batch, "surrogate string"
        )
        flagged = candidates.join(
            reserved.distinct().withColumn("clash", F.lit(True)), "surrogate", "left"
        )
        may_be_in_corpus = is_permuted & F.lit(attempt == 0)
        eligible = flagged.filter(
            (F.isnull("clash") | may_be_in_corpus)
            & (F.col("surrogate") != F.col("value"))
        )
        accepted = scratch.save(
            top_n_per_key(eligible, ["surrogate"], ["kind", "value"], 1).select(
                "kind", "value", "surrogate"
            )
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.select("surrogate"))
        pending, n_pending = scratch.save_counted(
            pending.join(accepted, ["kind", "value"], "left_anti")
        )
        if not n_pending:
            return assigned


def _find_mentions(texts: pa.Array) -> list[pa.Array]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    mentions = [
        find_entities(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]
    return [
        pa.array(mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())])))
    ]


def _generate_candidates(
    inventor: SurrogateGenerator, attempt: int, entities: pa.Array
) -> list[pa.Array]:
    return [
        pa.array(
            [
                inventor.invent(**entity, attempt=attempt)
                for entity in entities.to_pylist()
            ],
            pa.string(),
        )
    ]


def _replace_mentions_batch(docs: pa.Array) -> list[pa.Array]:
    texts, spans = zip(*(_replace_mentions(**doc) for doc in docs.to_pylist()))
    return [
        pa.array(texts, pa.string()),
        pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
    ]


def _replace_mentions(
    text: str, mentions: Sequence[dict], chosen: Sequence[dict]
) -> tuple[str, list[tuple]]:
    surrogates = {
        (entry["kind"], entry["value"]): entry["surrogate"] for entry in chosen
    }
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for start, end, kind, value in (mention.values() for mention in mentions):
        replacement = match_format(text[start:end], kind, surrogates[kind, value])
        parts += [text[read_offset:start], replacement]
        write_offset += start - read_offset + len(replacement)
        spans.append((write_offset - len(replacement), write_offset, kind))
        read_offset = end
    return "".join(parts) + text[read_offset:], spans
