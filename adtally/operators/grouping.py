"""Aggregate by high-cardinality keys, such as event or device ids, that are nearly unique per row.

A plain ``groupBy`` keeps all of a task's groups in a hash table, both before and after the shuffle.
Spark sizes tasks by compressed bytes, so for such keys that table takes gigabytes. This module
pre-aggregates small chunks before the shuffle, which still reduces a hot key to a few rows, and
scales the number of shuffle partitions with the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adtally.functions.measures import sum_columns

ROWS_PER_TASK = 250_000
RUN_BYTES = 32 * 2**20


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to group ``rows``. Runs a count, which reads no columns on Parquet."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def value_counts(
    rows: DataFrame, key: str, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count each ``value``, cast to string, per ``key`` and ``column_name``, including nulls."""

    def count_column(chunk: pa.Table, name: str) -> pa.Table:
        counts = chunk.group_by([key, name], use_threads=False).aggregate(
            [([], "count_all")]
        )
        arrays = [
            counts[key],
            pa.repeat(name, len(counts)),
            counts[name],
            counts["count_all"],
        ]
        return pa.table(arrays, [*keys, "count"])

    def count_chunk(chunk: pa.Table) -> pa.Table:
        return pa.concat_tables(count_column(chunk, name) for name in columns)

    keys = [key, "column_name", "value"]
    strings = rows.select(
        key, *[rows[name].cast("string").alias(name) for name in columns]
    )
    schema = (
        StructType([rows.schema[key]])
        .add("column_name", "string")
        .add("value", "string")
    )
    return _merge_partial_sums(
        _partial_aggregate(strings, count_chunk, schema.add("count", "long")),
        keys,
        ["count"],
        num_partitions,
    )


def sum_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], num_partitions: int
) -> DataFrame:
    """Group by ``keys`` and sum the integer ``measures``."""

    def sum_chunk(chunk: pa.Table) -> pa.Table:
        totals = chunk.group_by(list(keys), use_threads=False).aggregate(
            [(name, "sum") for name in measures]
        )
        reordered = totals.select([*keys, *[f"{name}_sum" for name in measures]])
        return reordered.rename_columns([*keys, *measures])

    projected = rows.select(
        *keys, *[rows[name].cast("bigint").alias(name) for name in measures]
    )
    return _merge_partial_sums(
        _partial_aggregate(projected, sum_chunk, projected.schema),
        keys,
        measures,
        num_partitions,
    )


def _partial_aggregate(
    rows: DataFrame, combine: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Pre-aggregate each partition by applying ``combine`` to chunks of about ``RUN_BYTES``."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            num_bytes += batch.nbytes
            if num_bytes >= RUN_BYTES:
                yield from combine(pa.Table.from_batches(chunk)).to_batches()
                chunk, num_bytes = [], 0
        if chunk:
            yield from combine(pa.Table.from_batches(chunk)).to_batches()

    return rows.mapInArrow(combine_batches, schema.toNullable())


def _merge_partial_sums(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    return (
        partials.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
