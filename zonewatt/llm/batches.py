"""Helpers for running NumPy code over DataFrame rows in size-bounded Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt.operators.skew import top_n_per_key
from zonewatt.session import add_package_to_worker_path, set_defaults

BATCH_BYTES = 6 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size unless already configured."""
    add_package_to_worker_path(spark)
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` to `df`, replacing existing columns with the same names.

    `compute` receives a batch of `source` and returns one array per field. No other column is serialized to Python.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    temp_col = temp_column_name()
    names = schema.names

    def compute_struct(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(compute(values)), names)

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    computed = F.arrow_udf(compute_struct, schema).asNondeterministic()(source)
    return (
        df.withColumn(temp_col, computed)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def select_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of `df` for each value of `key` present in the single-column `keys_df`."""
    key_col = temp_column_name()
    keyed_df = df.select(F.struct("*").alias("row"), key.alias(key_col))
    return (
        top_n_per_key(keyed_df, [key_col], [key_col], 1)
        .join(keys_df.toDF(key_col), key_col, "left_semi")
        .select("row.*")
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Combine batches into tables of at most `max_bytes`, unless a single batch or `min_rows` rows require more."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        if n_rows >= min_rows and n_bytes + batch.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes, n_rows = [], 0, 0
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + batch.num_rows
    if n_rows:
        yield pa.Table.from_batches(buffer)
