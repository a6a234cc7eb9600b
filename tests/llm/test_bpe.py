"""Test that byte-pair encoding matches the `tokenizers` library and round-trips."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from zonewatt.llm.bpe import (
    codec_for,
    decode_ids,
    encode_texts,
    read_tokenizer_definition,
)
from zonewatt.llm.queries import token_round_trips, tokenizer_file

TEXT_FRAGMENTS = [
    *"ab1'stre. \n\t\r!é\xa0\u2029\u3000\x85\x1c😀中\0\u088f",
    "<|endoftext|>",
    "<|",
    "  ",
    "'ll",
    " the",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def codec():
    return codec_for(read_tokenizer_definition(tokenizer_file()))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_reference_tokenizer_and_round_trips(library, codec, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(library, codec, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, library
):
    texts = [*EDGE_CASE_TEXTS, "one", "word " * 200_000]
    docs = make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)]).withColumns(
        {"ids": F.lit(1), "decoded": F.lit(2)}
    )
    rows = to_sorted_dicts(
        decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file())
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")
    assert to_sorted_rows(encode_texts(docs.limit(0), tokenizer_file())) == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([None, 0, -4, 10**6],)], "ids array<int>")
    assert to_sorted_rows(decode_ids(ids_df, tokenizer_file()), "decoded") == [
        ("",),
        ("!",),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    lowercase_definition = json.loads(Path(tokenizer_file()).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_definition))
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(str(tmp_path / "lowering.json"))


def test_query_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    digests = collect_by_id(token_round_trips(spark, sample_dir))
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        expected = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert list(digests[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *expected,
        ]
