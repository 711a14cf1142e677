"""Distributed sorting and row numbering.

Strings sort in UTF-8 byte order with nulls first. The remaining columns break ties, so a sorted
report is deterministic on any cluster and large groups of tied rows are spread over several tasks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from adtally.operators.joins import can_broadcast, with_group_aggregates
from adtally.session import materialize

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
POSITION_MASK = 2**33 - 1


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by string keys in ascending lexicographic order, so ``10`` comes before ``9``."""
    return df.orderBy(*keys)


def order_by_pv(df: DataFrame) -> DataFrame:
    """Sort by impressions, descending."""
    return df.orderBy(*_descending_sort_columns(df, ["pv"]))


def order_by_pv_click(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sort by impressions, then clicks, both descending, inside each group of ``within``."""
    return df.orderBy(*_descending_sort_columns(df, ["pv", "click"], within))


def bucketed_sort(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``bucket`` as ``pmod(pv, num_buckets)`` and sort the rows within each bucket."""
    if num_buckets < 1:
        raise ValueError(f"there must be at least one bucket, not {num_buckets}")
    bucketed = df.withColumn("bucket", pmod("pv", lit(num_buckets)).cast("int"))
    return order_by_pv_click(bucketed, within=["bucket"])


def with_top_click(df: DataFrame) -> DataFrame:
    """Add ``top_click``, the maximum click count among rows with the same impression count."""
    with_max = with_group_aggregates(df, ["pv"], F.max("click").alias("top_click"))
    return with_max.select(*df.columns, "top_click")


def with_row_number(sorted_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``row_no`` to a DataFrame that has just been sorted.

    Numbering restarts for each group of ``within``, which must be the leading sort columns.
    """
    return number_materialized_rows(materialize(sorted_df), within)


def number_materialized_rows(
    sorted_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no`` like :func:`with_row_number`, for sorted rows that are already materialized.

    A global sort range-partitions the data. A row's number is its position within its partition plus
    the row counts of all preceding partitions, so no task reads more than one partition.
    """
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    indexed = sorted_df.withColumns(
        {"slice": spark_partition_id(), "position": position}
    )
    with_offset = (
        _with_group_offset(indexed, within)
        if within
        else _with_partition_offset(indexed)
    )
    row_no = col("offset") + col("position") + 1
    return with_offset.select(row_no.alias("row_no"), *sorted_df.columns)


def _descending_sort_columns(
    df: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> list[Column | str]:
    tiebreakers = [
        column for column in df.columns if column not in (*within, *measures)
    ]
    # The partition id leaves the visible order unchanged but spreads identical rows to avoid skew.
    return [*within, *map(desc, measures), *tiebreakers, spark_partition_id()]


def _with_partition_offset(indexed: DataFrame) -> DataFrame:
    # Only one count per partition is collected to the driver, never the data itself.
    partition_sizes = dict(indexed.groupBy("slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[slice]")
    return indexed.withColumn("offset", offset)


def _with_group_offset(indexed: DataFrame, within: Sequence[str]) -> DataFrame:
    # Wrap the group columns in a struct to make the join key null-safe.
    grouped = indexed.withColumn("group", struct(*within))
    partition_stats = grouped.groupBy("group", "slice").agg(
        count("*").alias("size"), F.min("position").alias("start")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("group").orderBy("slice"))
    offset = cumulative_size - col("size") - col("start")
    offsets = materialize(
        partition_stats.select("group.*", "slice", offset.alias("offset"))
    )
    offset_lookup = offsets.select(struct(*within).alias("group"), "slice", "offset")
    return grouped.join(
        broadcast(offset_lookup) if can_broadcast(offsets) else offset_lookup,
        ["group", "slice"],
    )
