"""Detection of coordinated clicking by groups of devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from adtally.functions.measures import is_click
from adtally.operators.filters import filter_not_null
from adtally.operators.graph import connected_components
from adtally.operators.joins import with_group_aggregates
from adtally.session import materialize

CLICK_TARGET_KEYS = ("advertiser_id", "area_id", "log_date")


def burst_rings(log: DataFrame, burst_size: int = 5) -> DataFrame:
    """Group devices with click bursts into rings: connected components linked by shared targets.

    A target is an (advertiser, area, day) combination, and a burst is ``burst_size`` or more clicks
    from one device on one target. The ring id is the smallest device id in the ring.

    Each device gets an edge to its target's smallest device id rather than to every other device, so
    the number of edges per target is linear instead of quadratic.
    """
    bursts = materialize(
        filter_not_null(log.filter(is_click()), "device_id", *CLICK_TARGET_KEYS)
        .groupBy("device_id", *CLICK_TARGET_KEYS)
        .count()
        .filter(col("count") >= burst_size)
    )
    edges = with_group_aggregates(
        bursts, CLICK_TARGET_KEYS, F.min("device_id").alias("hub")
    )
    components = connected_components(edges.select("device_id", "hub")).toDF(
        "device_id", "ring_id"
    )
    ring_members = (
        bursts.groupBy("device_id")
        .agg(F.sum("count").alias("burst_clicks"))
        .join(components, "device_id", "left")
        .withColumn("ring_id", coalesce("ring_id", "device_id"))
    )
    members_with_size = with_group_aggregates(
        materialize(ring_members), ["ring_id"], count("*").alias("ring_size")
    )
    return members_with_size.select("device_id", "ring_id", "ring_size", "burst_clicks")
