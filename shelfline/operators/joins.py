"""Join helpers for skewed keys and for inputs whose size Spark underestimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.frames import shuffle_partitions

# Several salted keys can hash to the same partition, so keep each one smaller than a partition.
_SALTS_PER_SHARE = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` with null-safe equality, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime. Otherwise it splits
    skewed partitions, but only if both sides come directly from a shuffle, which is not the case when
    ``lookup_df`` was just aggregated by the same keys. Packing the join keys into a struct forces that shuffle.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(lookup_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of average-sized shuffle partitions that its rows need.

    A key is hot if it needs more than one. Hot keys can't outnumber partitions, so only that many are collected.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    counts = df.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(F.desc("count"), "key").take(num_partitions + 1))
    total = top_counts.pop(None, 0)
    return {
        key: -(-count * num_partitions // total)
        for key, count in top_counts.items()
        if count * num_partitions > total
    }


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join``, salting the hot keys of ``df`` and replicating the matching rows of ``lookup_df``.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. ``df`` is read twice.
    The salt includes the input partition id, which spreads identical rows and is stable across task retries.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, how)
    hashes, counts = (
        F.from_json(F.lit(str(list(values))), "array<bigint>")
        for values in (hot_keys, hot_keys.values())
    )
    partitions_needed = F.try_element_at(
        F.map_from_arrays(hashes, counts), F.xxhash64(*keys)
    )
    num_salts = F.coalesce(partitions_needed * _SALTS_PER_SHARE, F.lit(1))
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a sort-merge join, shuffling both sides.

    Spark estimates an exploded DataFrame to be about the size of its input, so it may try to broadcast one
    that is a hundred times larger than estimated.
    """
    return df.hint("merge")


def without(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``exclude_df``, using a null-safe anti join. Duplicates are preserved."""
    return lookup_join(df, exclude_df.select(*keys).distinct(), keys, "left_anti")
