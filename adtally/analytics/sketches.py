"""Approximate reach from sketches: bounded-size summaries that can be stored and merged.

Distinct device counts are not additive, but their sketches are mergeable, so rollups do not need
to rescan the log. Estimates are nearly exact at low cardinality; at high cardinality the standard
error is about 1%.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from adtally.functions.dates import WEEK_DAYS
from adtally.operators.filters import (
    filter_valid_dates,
    filter_not_null,
    filter_impressions,
)
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS, DAY_AREA_KEYS
from adtally.session import materialize

# HyperLogLog with 2**14 registers takes at most 16 KiB, a theta sketch of 2**13 hashes 128 KiB.
HLL_BITS = 14
THETA_BITS = 13
GRAINS = ("day_area", "day", "area", "all")
PAIR_BLOCKS = 8


def area_user_sketches(log: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``devices`` per day and area."""
    return (
        filter_not_null(log, *DAY_AREA_KEYS, "device_id")
        .groupBy(*DAY_AREA_KEYS)
        .agg(_device_sketch())
    )


def estimate_area_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day and area, per day, per area and overall.

    Takes the output of :func:`area_user_sketches`. The input may contain sketches for the same day
    and area from multiple runs.
    """
    user_counts = sketches.cube(*DAY_AREA_KEYS).agg(
        get(lit(list(GRAINS)), grouping_id().cast("int")).alias("grain"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("user_count"),
    )
    return user_counts.select("grain", *DAY_AREA_KEYS, "user_count")


def build_advertiser_day_sketches(log: DataFrame) -> DataFrame:
    """Count impressions and build an HLL sketch of the ``devices`` reached, per advertiser and day."""
    grouped = filter_impressions(log, *DEVICE_ADVERTISER_KEYS).groupBy(
        "advertiser_id", "log_date"
    )
    return filter_valid_dates(grouped.agg(count("*").alias("pv"), _device_sketch()))


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Compute exact impressions and estimated reach per advertiser over a trailing seven-day window."""
    week_window = (
        Window.partitionBy("advertiser_id")
        .orderBy("day")
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return sketches.select(
        "advertiser_id",
        "log_date",
        F.sum("pv").over(week_window).alias("pv_7d"),
        hll_sketch_estimate(hll_union_agg("devices").over(week_window)).alias(
            "reach_7d"
        ),
    )


def build_audience_sketches(log: DataFrame) -> DataFrame:
    """Build a theta sketch of each advertiser's ``audience``. Theta sketches support intersection."""
    audience_sketch = theta_sketch_agg(_device_hash(), THETA_BITS).alias("audience")
    return (
        filter_impressions(log, *DEVICE_ADVERTISER_KEYS)
        .groupBy("advertiser_id")
        .agg(audience_sketch)
    )


def estimate_audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of advertisers.

    Takes the output of :func:`build_audience_sketches`. The result has one row per pair, so its size
    is independent of traffic volume. The self-join is split into a grid of blocks, and each block
    receives only the sketches for its own rows and columns.
    """
    all_block_ids = explode(sequence(lit(0), lit(PAIR_BLOCKS - 1)))
    block_id = pmod(F.hash("advertiser_id"), PAIR_BLOCKS)
    with_reach = materialize(
        sketches.withColumn("reach", theta_sketch_estimate("audience"))
    )

    def build_join_side(
        alias: str, row_block: Column, column_block: Column
    ) -> DataFrame:
        return with_reach.select(
            struct("*").alias(alias),
            row_block.alias("row"),
            column_block.alias("column"),
        )

    pairs = (
        build_join_side("a", block_id, all_block_ids)
        .join(
            build_join_side("b", all_block_ids, block_id).hint("shuffle_hash"),
            ["row", "column"],
        )
        .filter(col("a.advertiser_id") < col("b.advertiser_id"))
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return pairs.withColumn(
        "shared_devices", least(intersection_size, "a.reach", "b.reach")
    ).select(
        col("a.advertiser_id").alias("advertiser_a"),
        col("b.advertiser_id").alias("advertiser_b"),
        (col("a.reach") + col("b.reach") - col("shared_devices")).alias(
            "union_devices"
        ),
        "shared_devices",
    )


def _device_sketch() -> Column:
    return hll_sketch_agg(_device_hash(), HLL_BITS).alias("devices")


def _device_hash() -> Column:
    # Hash first: sketches ignore empty strings, which are valid device ids here.
    return xxhash64("device_id")
