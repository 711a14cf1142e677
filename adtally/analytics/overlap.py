"""Exact audience overlap between advertisers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from adtally.operators.filters import filter_impressions
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS

DEVICES_PER_BLOCK = 2**17


def compute_audience_overlaps(log: DataFrame) -> DataFrame:
    """Compute reach, overlap and Jaccard similarity for each pair of advertisers with a shared device.

    Enumerating advertiser pairs per device would be quadratic in the device's activity. Instead, each
    task builds one bitset per advertiser for a block of devices and intersects the bitsets. It emits
    one count per pair and block, so the cost scales with the number of devices and is the same for a
    device that saw every advertiser as for any other. A device's row size is bounded by the number of
    advertisers, regardless of its event count.
    """
    devices = (
        filter_impressions(log, *DEVICE_ADVERTISER_KEYS)
        .groupBy("device_id")
        .agg(collect_set("advertiser_id").alias("saw"))
    )
    pair_counts = (
        _compute_block_overlaps(devices.select("saw"))
        .groupBy("advertiser_a", "advertiser_b")
        .agg(F.sum("devices").alias("shared_devices"))
    )
    advertiser_a = col("advertiser_a")
    advertiser_b = col("advertiser_b")
    shared_devices = col("shared_devices")
    # An advertiser's overlap with itself is its reach.
    self_overlap = F.max(when(advertiser_a == advertiser_b, shared_devices))
    pairs_with_reach = pair_counts.select(
        advertiser_a,
        advertiser_b,
        self_overlap.over(Window.partitionBy(advertiser_a)).alias("reach_a"),
        self_overlap.over(Window.partitionBy(advertiser_b)).alias("reach_b"),
        shared_devices,
    )
    union_size = col("reach_a") + col("reach_b") - shared_devices
    return pairs_with_reach.filter(advertiser_a != advertiser_b).withColumn(
        "jaccard", shared_devices / union_size
    )


def _compute_block_overlaps(devices: DataFrame) -> DataFrame:
    block_size = DEVICES_PER_BLOCK

    def process_partition(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def count_overlaps(block):
            advertiser_lists = pa.concat_arrays(block)
            advertisers = pc.unique(advertiser_lists.flatten()).sort()
            row_indices = pc.index_in(
                advertiser_lists.flatten(), advertisers
            ).to_numpy()
            word_indices, bit_offsets = np.divmod(
                pc.list_parent_indices(advertiser_lists).to_numpy(), 64
            )
            bitsets = np.zeros(
                (len(advertisers), len(advertiser_lists) // 64 + 1), np.uint64
            )
            np.bitwise_or.at(
                bitsets,
                (row_indices, word_indices),
                np.uint64(1) << bit_offsets.astype(np.uint64),
            )
            for index, bitset in enumerate(bitsets):
                overlap_counts = np.bitwise_count(bitsets[index:] & bitset).sum(
                    axis=1, dtype=np.int64
                )
                (match_offsets,) = overlap_counts.nonzero()
                yield pa.record_batch(
                    {
                        "advertiser_a": pa.repeat(
                            advertisers[index], len(match_offsets)
                        ),
                        "advertiser_b": advertisers.take(index + match_offsets),
                        "devices": overlap_counts[match_offsets],
                    }
                )

        block, row_count = [], 0
        for batch in batches:
            block.append(batch["saw"])
            row_count += batch.num_rows
            if row_count >= block_size:
                yield from count_overlaps(block)
                block, row_count = [], 0
        if row_count:
            yield from count_overlaps(block)

    return devices.mapInArrow(
        process_partition, "advertiser_a string, advertiser_b string, devices bigint"
    )
