"""Detect heavy hitters: keys that account for a large share of a table's rows.

Both predicates compare 64-bit key hashes, so at most ``1 / share`` values are collected to the
driver regardless of table or key size. The predicates can be applied to any DataFrame whose key
columns have the same names and types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from adtally.session import default_num_partitions

# Spark's freqItems keeps at most 10,000 counters.
MIN_SHARE = 1e-4


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], share: float, min_rows: int = 0
) -> Column:
    """Build a predicate matching only keys whose count exceeds both ``share`` of all rows and ``min_rows``.

    Hashes are counted within each task and the partial counts are merged in parallel.
    """
    counts = df.groupBy(expr(_key_hash(keys)).alias("key_hash")).agg(
        count("*").alias("n")
    )
    total = counts.agg(F.sum("n")).scalar()
    hot_keys = counts.filter((col("n") > total * share) & (col("n") > min_rows))
    return _key_hash_in(keys, [row.key_hash for row in hot_keys.collect()])


def build_frequent_key_predicate(
    df: DataFrame, keys: Sequence[str], share: float
) -> Column:
    """Build a predicate matching every key with more than ``share`` of the rows, with few false positives.

    Runs in one pass with ``1 / share`` counters per task (Misra and Gries, 1982), without shuffling rows.
    """
    if share < MIN_SHARE:
        raise ValueError(
            f"shares below {MIN_SHARE} cannot be looked for; count every key instead"
        )
    # A single task merges all counters, so the partition count must not grow with the input.
    hashes = df.select(expr(_key_hash(keys)).alias("key_hash")).coalesce(
        default_num_partitions(df.sparkSession)
    )
    (frequent_hashes,) = hashes.freqItems(["key_hash"], share).first()
    return _key_hash_in(keys, frequent_hashes)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    if not hashes:
        return lit(False)
    # A SQL string sends the list to the JVM in one Py4J call instead of one call per value.
    return expr(f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})")
