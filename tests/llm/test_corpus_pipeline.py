"""Test the corpus pipeline stages individually and end to end."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_text
from zonewatt.llm.queries import SECRET_CONFIG_KEY
from zonewatt.session import default_settings
from zonewatt.workspace import materialize

# Synthetic address used only for testing.
EMAIL_ADDRESS = "someone.7@mail.example"


@pytest.fixture(autouse=True)
def secret(spark):
    with default_settings(spark, {SECRET_CONFIG_KEY: "test"}):
        yield


def with_metadata_columns(docs):
    null_string = F.lit(None).cast("string")
    return docs.withColumns(
        {
            "lang": null_string,
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    exact_dup_text = generate_text(1, 100)
    near_dup_text = generate_text(2, 3000)
    texts = [
        None,
        "spam " * 99,
        exact_dup_text,
        exact_dup_text,
        near_dup_text,
        apply_random_edits(near_dup_text, 1, 9),
        f"{generate_text(3, 50)} {EMAIL_ADDRESS}",
    ]
    docs = with_metadata_columns(make_documents_df(spark, texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in to_sorted_rows(docs, "doc_id")])
    assert ids_by_stage == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 4, 6], [3, 4, 6]]
    *clean_rows, pii_row = to_sorted_dicts(docs)
    assert [row["text"] for row in clean_rows] == [exact_dup_text, near_dup_text]
    assert EMAIL_ADDRESS not in pii_row["text"] and pii_row["n_chars"] == len(
        pii_row["text"]
    )
    chunk_columns = ("doc_id", "piece", "length", "ids_crc32")
    assert to_sorted_rows(run(spark, str(tmp_path)), *chunk_columns) == to_sorted_rows(
        STAGES[-1][1](spark, docs, ""), *chunk_columns
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1, 1]),
        ("exact_dedup", [None, 1, 3]),
        ("near_dedup", [None, 1, 2, 3]),
        ("pii", [None, 1, 1, 2, 3]),
        ("packing", [None, 1, 1, 2, 3]),
    ],
)
def test_each_stage_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, name, ids
):
    docs = with_metadata_columns(
        make_documents_df(
            spark,
            [
                generate_text(1, 40),
                generate_text(1, 40),
                None,
                "",
                generate_text(2, 40),
            ],
            [1, 1, 2, 3, None],
        )
    )
    docs = docs.withColumns(
        {
            column: F.lit("mine")
            for column in ("kept", "row", "n_entities", "entities", "length")
        }
    )
    stage = dict(STAGES)[name]
    result_df = stage(spark, docs, "")
    rows = to_sorted_rows(result_df)
    assert [row[0] for row in rows] == ids
    assert name == "packing" or (
        result_df.dtypes == docs.dtypes and set(rows) <= set(to_sorted_rows(docs))
    )
    assert to_sorted_rows(stage(spark, docs.limit(0), "")) == []
