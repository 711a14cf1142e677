"""Helpers for running Python UDFs on large text columns with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20
MAX_CACHE_ENTRIES = 2**19

ArrayFunction = Callable[[pa.Array], pa.Array]
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


class BoundedCache(dict):
    """Memoization cache that computes values on first access and evicts all entries when full.

    A cache hit costs one dictionary lookup, about half the cost of an LRU cache hit.
    """

    def __init__(self, function: Callable, limit: int = MAX_CACHE_ENTRIES):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        result = self[key] = self._function(key)
        return result


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless a limit is already configured.

    Long texts fill Spark's default 64 MiB batches, and each task holds several off-heap copies of a
    batch. The setting must persist after this call because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_arrow_batches(
    column: Column, create_mapper: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Apply an Arrow array-to-array function to a column in slices of about 1 MiB.

    Each task calls ``create_mapper`` once, so the returned function can reuse lookup tables and caches.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(create_mapper(), slice_batches(batches))
        # Python workers are reused, so release this task's memory before the worker goes idle.
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters and projections.
    return arrow_udf(map_batches, return_type).asNondeterministic()(column)


def slice_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Split batches into slices of about 1 MiB, with at least one row per slice."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for offset in range(0, len(batch), rows_per_slice):
            yield batch.slice(offset, rows_per_slice)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the flattened ``values`` of each list. Empty lists sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[non_empty_indices] = np.add.reduceat(values, offsets[non_empty_indices])
    return sums
