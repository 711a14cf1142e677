"""Clustering devices into audience segments by the advertisers that they see."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from adtally.operators.filters import filter_impressions
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS
from adtally.operators.ordering import with_row_number
from adtally.session import materialize


def assign_audience_segments(
    log: DataFrame, segments: int = 8, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Give every device that saw an ad a ``segment`` from 0 to ``segments - 1``.

    A device's profile is its impressions per advertiser, scaled to length 1, so that taste counts
    and activity doesn't. Profiles are sparse vectors, clustered by k-means. Its outcome depends on
    where it starts, so it runs once for each of the ``seeds`` and the tightest clustering is kept.
    """
    profiles = _build_device_profiles(log)
    if profiles.isEmpty():
        return profiles.select("device_id", "pv", lit(0).alias("segment"))
    k_means = KMeans(
        k=segments, featuresCol="profile", predictionCol="segment", maxIter=40, tol=2e-3
    )
    models = [k_means.setSeed(seed).fit(profiles) for seed in seeds]
    tightest = min(models, key=lambda model: model.summary.trainingCost)
    return tightest.transform(profiles).select("device_id", "pv", "segment")


def _build_device_profiles(log: DataFrame) -> DataFrame:
    """One row per device, with at most one vector entry for each advertiser."""
    counts = materialize(
        filter_impressions(log, *DEVICE_ADVERTISER_KEYS)
        .groupBy(*DEVICE_ADVERTISER_KEYS)
        .count()
    )
    axes = with_row_number(
        counts.select("advertiser_id").distinct().orderBy("advertiser_id")
    )
    entry = struct((col("row_no") - 1).alias("axis"), "count")
    devices = (
        join_lookup(counts, axes, ["advertiser_id"], "inner")
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("pv"), sort_array(collect_list(entry)).alias("entries")
        )
    )
    # Shares first: devices with proportional counts then get the same floats, bit for bit.
    shares = transform("entries.count", lambda count: count / col("pv"))
    vectors = devices.withColumn(
        "shares", _sparse_vector(axes.count(), col("entries.axis"), shares)
    )
    scaled = Normalizer(inputCol="shares", outputCol="profile").transform(vectors)
    return materialize(scaled.select("device_id", "pv", "profile"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    # No SQL function builds a sparse vector, but the JSON reader knows the type's stored form.
    stored = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    holder = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(stored.alias("vector"))), holder)["vector"]
