"""Build a training sequence packing plan from raw documents: filter, deduplicate, pseudonymise PII, and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve the
input columns, including any extra ones. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.llm.exact_dedup import drop_exact_duplicates
from zonewatt.llm.jaccard_join import drop_near_duplicates
from zonewatt.llm.parity_sketch import SimilarityConfig
from zonewatt.llm.personal_data import pseudonymise_pii
from zonewatt.llm.quality import drop_low_quality
from zonewatt.llm.queries import packing_plan, read_documents, surrogate_secret
from zonewatt.workspace import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update `n_chars` where the text changed. No rows are dropped."""
    nested_df = docs.select(F.struct("*").dropFields("text").alias("row"), "text")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_entities") > 0, F.length("text")).otherwise(row["n_chars"]),
        )
    pseudonymised_df = pseudonymise_pii(nested_df, surrogate_secret(spark))
    return pseudonymised_df.select([row[name].alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, persisting each output as Parquet until the next stage completes."""
    docs = read_documents(spark, sf_dir)
    scratch_tables = ScratchTables(spark, "corpus")
    for _, stage in STAGES:
        previous_df = docs
        docs = scratch_tables.save(stage(spark, docs, sf_dir))
        scratch_tables.discard(previous_df)
    return docs
