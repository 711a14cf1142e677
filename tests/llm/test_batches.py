"""Tests that memory usage in Python tasks stays bounded."""

import pyarrow as pa

from adtally.llm import batches


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(input_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in input_batches)

    batches.limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    assert (
        max(texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()).size
        < 2 * batches.BATCH_BYTES
    )


def test_bounded_cache_resets_when_full():
    cache = batches.BoundedCache(str, limit=3)
    assert [cache[n % 5] for n in range(7)] == list("0123401")
    assert len(cache) <= 3
