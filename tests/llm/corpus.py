"""Test corpus builders and the simple tokenizers shared by the brute-force reference implementations."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonewatt.llm.queries import SQL_FOLDER

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "a\xa0b\u2028c \x1c d\0e",
    "ÉCOLE école 😀 中文",
    "x" * 70_000,
]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").translate(_LOWER_ASCII))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic, digit-free words with frequencies skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (str(int(vocabulary ** rng.random() ** 0.5)) for _ in range(n_words))
    return " ".join(
        "w" + word_id.translate(str.maketrans(string.digits, "aeioulmnrt"))
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            seed * 1000 + edit_index, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs are sequential from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).repartition(3)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(
            (SQL_FOLDER / f"{query_name}.sql").read_text()
        ).to_arrow_table()
