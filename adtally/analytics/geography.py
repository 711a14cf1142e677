"""Device movement between areas and clustering of areas by shared audience."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lag,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from adtally.operators.filters import filter_valid_dates, filter_not_null
from adtally.operators.graph import connected_components
from adtally.operators.joins import with_group_aggregates
from adtally.session import materialize


def device_flows(log: DataFrame) -> DataFrame:
    """Count moves and distinct devices for each change of primary area between successive active days."""
    primary_areas = (
        filter_valid_dates(filter_not_null(log, "area_id", "device_id"))
        .groupBy("device_id", "day", "area_id")
        .count()
        .groupBy("device_id", "day")
        .agg(_most_frequent("area_id").alias("to_area"))
    )
    previous_area = lag("to_area").over(Window.partitionBy("device_id").orderBy("day"))
    return (
        primary_areas.withColumn("from_area", previous_area)
        .filter(col("from_area") != col("to_area"))
        .groupBy("from_area", "to_area")
        .agg(
            count("*").alias("move_count"),
            count_distinct("device_id").alias("device_count"),
        )
    )


def markets(log: DataFrame) -> DataFrame:
    """Cluster areas into markets by shared audience.

    Each device counts towards one pair of areas, its top two by row count. An area's partner is the area
    paired with it by the most devices, and a market is a connected component of the partner graph.
    """
    partners = materialize(
        _find_top_partner_areas(filter_not_null(log, "area_id", "device_id"))
    )
    components = connected_components(filter_not_null(partners, "partner_id")).toDF(
        "area_id", "market_id"
    )
    market_members = partners.join(components, "area_id", "left").withColumn(
        "market_id", coalesce("market_id", "area_id")
    )
    members_with_size = with_group_aggregates(
        materialize(market_members), ["market_id"], count("*").alias("market_size")
    )
    return members_with_size.select("area_id", "partner_id", "market_id", "market_size")


def _find_top_partner_areas(log: DataFrame) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so one task need not receive all of a device's areas.
    rank_window = Window.partitionBy("device_id").orderBy(desc("count"), "area_id")
    pair_counts = (
        log.groupBy("device_id", "area_id")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= 2)
        .groupBy("device_id")
        .agg(F.min("area_id").alias("one"), F.max("area_id").alias("other"))
        .filter(col("one") != col("other"))
        .groupBy("one", "other")
        .count()
    )
    symmetric_pairs = pair_counts.select(
        stack(lit(2), "one", "other", "other", "one").alias("area_id", "partner_id"),
        "count",
    )
    all_areas = log.select("area_id").distinct()
    return (
        symmetric_pairs.unionByName(all_areas, allowMissingColumns=True)
        .groupBy("area_id")
        .agg(_most_frequent("partner_id").alias("partner_id"))
    )


def _most_frequent(column: str) -> Column:
    """Return the group's non-null value with the highest ``count``, breaking ties by smallest value."""
    sort_key = struct((-col("count")).alias("rarity"), column)
    return F.min(when(isnotnull(column), sort_key))[column]
