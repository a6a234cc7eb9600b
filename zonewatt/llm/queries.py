"""Queries that run the operators with production settings on a data directory's full `documents` and `pages` tables.

Large outputs are reduced to digests that can be compared across runs. The tokenizer is loaded from `TOKENIZER_FILE`
in the directory given by the TOKENIZER_DIR environment variable.
"""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.llm.bpe import encode_and_decode
from zonewatt.llm.exact_dedup import find_duplicates
from zonewatt.llm.jaccard_join import find_near_duplicates
from zonewatt.llm.katz import train_and_score
from zonewatt.llm.language import train_language_model
from zonewatt.llm.main_text import extract_main_text
from zonewatt.llm.packing import chunk_documents, pack_chunks
from zonewatt.llm.parity_sketch import SimilarityConfig
from zonewatt.llm.personal_data import pseudonymise_pii
from zonewatt.llm.quality import evaluate_quality

SQL_FOLDER = Path(__file__).parent / "sql"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
SECRET_CONFIG_KEY = "spark.zonewatt.surrogates.secret"
DEV_SECRET = "for trials only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table, with columns `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def tokenizer_file() -> str:
    """Return the path to the production tokenizer."""
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def surrogate_secret(spark: SparkSession) -> str:
    """Read `SECRET_CONFIG_KEY` from the session. If unset, warn and use a public default for reproducible dev runs."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is not set, so anyone can test guesses against the surrogates",
        stacklevel=2,
    )
    return DEV_SECRET


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of `docs` a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    chunks = chunk_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogates' positions."""
    return pseudonymise_pii(
        read_documents(spark, data_dir).select("doc_id", "text"),
        surrogate_secret(spark),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=90)
    ).drop("text_hash")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member of the group is kept."""
    return find_duplicates(read_documents(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    return train_and_score(
        read_documents(spark, data_dir), is_training=_fold_index(7) != 2
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of four of five folds."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_index(5) == 0)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return model.predict(docs.select("doc_id", "held_out", "text")).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
