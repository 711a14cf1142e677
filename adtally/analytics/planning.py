"""Reach planning: selecting a small set of placements that covers most of an advertiser's audience."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from adtally.operators.filters import filter_impressions
from adtally.operators.joins import can_broadcast, join_lookup, with_group_aggregates
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS
from adtally.session import materialize, materialize_as_parquet

PLACEMENT_KEYS = ("ad_position", "terminal_id")


def greedy_reach_plan(log: DataFrame, target_percent: int = 80) -> DataFrame:
    """Greedily select each advertiser's placements by incremental reach until ``target_percent`` is met.

    Ties are broken by smallest position, then terminal. Devices with the same placement set are
    aggregated, and each iteration selects one placement for every advertiser still below its target.
    """
    unreached = _count_devices_by_placement_set(log)
    selections = []
    # Every iteration selects from these candidates, so one size check covers all the broadcasts.
    candidates = unreached.select(
        "advertiser_id", explode("placements"), "reach"
    ).distinct()
    use_broadcast = can_broadcast(candidates)
    while True:
        selections.append(materialize(_select_best_placements(unreached)))
        latest_selection = selections[-1].select("advertiser_id", "placement", "reach")
        if use_broadcast:
            joined = unreached.drop("reach").join(
                broadcast(latest_selection), "advertiser_id"
            )
        else:
            joined = join_lookup(
                unreached.drop("reach"), latest_selection, ["advertiser_id"], "inner"
            )
        is_below_target = 100 * col("reach") < target_percent * col("audience")
        remaining = joined.filter(
            is_below_target & ~array_contains("placements", col("placement"))
        )
        unreached = materialize_as_parquet(remaining.drop("placement"), "unreached")
        if unreached.isEmpty():
            break
    return reduce(DataFrame.union, selections).select(
        "advertiser_id",
        row_number()
        .over(Window.partitionBy("advertiser_id").orderBy("reach"))
        .alias("pick_no"),
        "placement.*",
        "new_devices",
        "reach",
        (col("reach") / col("audience")).alias("reach_share"),
    )


def _count_devices_by_placement_set(log: DataFrame) -> DataFrame:
    """Count ``devices`` per advertiser and set of ``placements`` (there are only a few dozen placements)."""
    device_counts = materialize(
        filter_impressions(log, *DEVICE_ADVERTISER_KEYS, *PLACEMENT_KEYS)
        .groupBy(*DEVICE_ADVERTISER_KEYS)
        .agg(sort_array(collect_set(struct(*PLACEMENT_KEYS))).alias("placements"))
        .groupBy("advertiser_id", "placements")
        .agg(count("*").alias("devices"))
    )
    counts_with_audience = with_group_aggregates(
        device_counts, ["advertiser_id"], F.sum("devices").alias("audience")
    )
    return counts_with_audience.withColumn("reach", lit(0))


def _select_best_placements(unreached: DataFrame) -> DataFrame:
    group_keys = ["advertiser_id", "audience", "reach"]
    best_placements = (
        unreached.withColumn("placement", explode("placements"))
        .groupBy(*group_keys, "placement")
        .agg((-F.sum("devices")).alias("minus_gain"))
        .groupBy(*group_keys)
        .agg(F.min(struct("minus_gain", "placement")).alias("best"))
    )
    gain = -col("best.minus_gain")
    reach = (col("reach") + gain).alias("reach")
    return best_placements.select(
        "advertiser_id", "audience", "best.placement", gain.alias("new_devices"), reach
    )
