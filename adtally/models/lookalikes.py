"""Build lookalike audiences: the devices most likely to become each advertiser's next clickers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    when,
)

from adtally.functions.dates import parse_day
from adtally.functions.measures import is_click, sum_columns
from adtally.operators.filters import filter_valid_dates, filter_impressions_and_clicks
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS
from adtally.operators.ordering import with_row_number
from adtally.session import materialize

HALF_LIFE_DAYS = 7
# Prior weights of the network-wide advertiser distribution and click rate, as pseudo-counts of
# device events.
TASTE_PRIOR = 10
CLICK_PRIOR = 30
PAGE_SIZE = 128


def find_likely_clickers(log: DataFrame, cutoff: str, size: int = 100) -> DataFrame:
    """Return the top ``size`` non-clicking devices for each advertiser with clicks, as of ``cutoff``.

    The ``score`` is the product of a device's recent activity, click rate and affinity (the
    advertiser's share of its events). Rate and affinity are smoothed towards network-wide values, so
    devices never exposed to the advertiser also get a score. ``clicked_later`` indicates whether the
    device clicked on or after ``cutoff``, so the audience can be evaluated on held-out days.

    The result is the exact top-k over all advertiser-device pairs, without a full cross join.
    Unexposed devices rank in the same order for every advertiser, so only the observed pairs and
    the top of that global ranking need to be scored.
    """
    interactions = materialize(_aggregate_interactions(log, parse_day(cutoff)))
    history = interactions.filter(col("events") > 0)
    total_events, total_clicks = (
        total or 0 for total in history.agg(*sum_columns("events", "clicks")).first()
    )
    devices = _rank_devices_by_score(history, total_clicks / max(total_events, 1))
    observed_pairs = materialize(interactions.join(devices, "device_id"))
    advertisers = materialize(_compute_candidate_depths(observed_pairs, size))
    unexposed_pairs = _find_unexposed_devices(devices, advertisers, observed_pairs)
    candidates = (
        observed_pairs.filter(col("clicks") == 0)
        .unionByName(unexposed_pairs, allowMissingColumns=True)
        .fillna({"events": 0, "clicked_later": False})
    )

    affinity = col("events") + TASTE_PRIOR * col("advertiser_events") / max(
        total_events, 1
    )
    rank_window = Window.partitionBy("advertiser_id").orderBy(
        desc("score"), "device_id"
    )
    return (
        join_lookup(candidates, advertisers, ["advertiser_id"], "inner")
        .withColumn("score", col("propensity") * affinity)
        .withColumn("audience_rank", row_number().over(rank_window))
        .filter(col("audience_rank") <= size)
        .select("advertiser_id", "audience_rank", "device_id", "score", "clicked_later")
    )


def _aggregate_interactions(log: DataFrame, cutoff: int) -> DataFrame:
    """Aggregate pre-cutoff features and the holdout click label for each advertiser-device pair."""
    is_before_cutoff = col("day") < cutoff
    # Use integer millionths so sums are order-independent and identical devices get identical scores.
    decay_weight = floor(1e6 * F.pow(0.5, (cutoff - col("day")) / HALF_LIFE_DAYS))
    return (
        filter_valid_dates(filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS))
        .groupBy(*DEVICE_ADVERTISER_KEYS)
        .agg(
            count_if(is_before_cutoff).alias("events"),
            count_if(is_before_cutoff & is_click()).alias("clicks"),
            F.sum(when(is_before_cutoff, decay_weight)).alias("recent_millionths"),
            bool_or(~is_before_cutoff & is_click()).alias("clicked_later"),
        )
    )


def _rank_devices_by_score(history: DataFrame, network_rate: float) -> DataFrame:
    """Rank devices by ``propensity``, the advertiser-independent part of the score."""
    totals = history.groupBy("device_id").agg(
        *sum_columns("events", "clicks", "recent_millionths")
    )
    events = col("events")
    smoothed_rate = (col("clicks") + CLICK_PRIOR * network_rate) / (
        events + CLICK_PRIOR
    )
    propensity = col("recent_millionths") / 1e6 * smoothed_rate / (events + TASTE_PRIOR)
    scored = totals.select("device_id", propensity.alias("propensity"))
    return with_row_number(scored.orderBy(desc("propensity"), "device_id"))


def _compute_candidate_depths(observed_pairs: DataFrame, size: int) -> DataFrame:
    """For each advertiser with clicks, find a device ranking ``depth`` that covers ``size`` candidates."""
    rank_buckets = observed_pairs.groupBy(
        "advertiser_id", ceil(log2("row_no")).alias("level")
    ).agg(*sum_columns("events"), count_if(col("clicks") > 0).alias("clickers"))
    cumulative_window = Window.partitionBy("advertiser_id").orderBy("level")
    depth = col("depth")
    min_sufficient_depth = F.min(when(F.pow(2.0, "level") >= depth, depth))
    return (
        rank_buckets.withColumn(
            "depth", size + F.sum("clickers").over(cumulative_window)
        )
        .groupBy("advertiser_id")
        .agg(
            F.sum("events").alias("advertiser_events"),
            coalesce(min_sufficient_depth, F.max(depth)).alias("depth"),
            *sum_columns("clickers"),
        )
        .filter(col("clickers") > 0)
    )


def _find_unexposed_devices(
    devices: DataFrame, advertisers: DataFrame, observed_pairs: DataFrame
) -> DataFrame:
    """For each advertiser, find the devices up to its ranking depth that have no events with it."""
    (max_depth,) = advertisers.agg(F.max("depth")).first()
    is_within_depth = col("row_no") <= (max_depth or 0)
    pages = explode(sequence(lit(0), floor(col("depth") / PAGE_SIZE))).alias("page")
    return (
        devices.filter(is_within_depth)
        .withColumn("page", floor(col("row_no") / PAGE_SIZE))
        .join(advertisers.select("advertiser_id", pages), "page")
        .join(
            observed_pairs.filter(is_within_depth),
            list(DEVICE_ADVERTISER_KEYS),
            "left_anti",
        )
    )
