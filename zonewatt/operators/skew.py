"""Ranking and join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.session import get_shuffle_partitions


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key sorted by `order`, with their 1-based rank in `place`.

    Spark plans a bounded `row_number` as a `WindowGroupLimit` on both sides of the shuffle, so each task
    shuffles at most `limit` rows per key, regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending `order`, deduplicating both before and after the shuffle."""
    return top_n_per_key(df, keys, [F.desc(column) for column in order], 1).drop(
        "place"
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` with one row per key.

    Spark broadcasts the lookup if its size is under the broadcast threshold, and otherwise splits skewed
    partitions of `df`. It can only split them if both sides come directly from a shuffle. A lookup that
    was just grouped by `join_keys` does not, so the rebalance hint adds one.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner-join `df` to `lookup`, salting hot values of the first join key to spread them across tasks.

    Intended for stateful streams, where adaptive query execution does not apply. `weight` is a column of `lookup`
    that estimates each key's volume. A value that would fill n partitions has its lookup rows replicated n times,
    and its rows in `df` are salted by hashing `spread_by`. There are always fewer hot values than shuffle
    partitions, so they are safe to collect.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitions_needed = F.ceil(
        F.sum(weight) * num_partitions / lookup.agg(F.sum(weight)).scalar()
    )
    hot_keys = (
        lookup.groupBy(join_keys[0])
        .agg(partitions_needed.alias("n"))
        .filter(F.col("n") > 1)
        .collect()
    )
    if not hot_keys:
        return df.join(lookup, list(join_keys))
    num_salts_by_key = F.create_map(
        *(F.lit(value) for row in hot_keys for value in row)
    )
    num_salts = F.coalesce(num_salts_by_key[F.col(join_keys[0])], F.lit(1))
    salted_df = df.withColumn("salt", F.pmod(F.hash(*spread_by), num_salts))
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [*join_keys, "salt"]).drop("salt")
