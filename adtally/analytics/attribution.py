"""Attribution of clicks to impressions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    last,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from adtally.functions.dates import WEEK_DAYS, from_epoch_day
from adtally.functions.measures import is_click, is_impression, sum_columns
from adtally.operators.filters import filter_valid_dates, filter_impressions_and_clicks
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import (
    DEVICE_ADVERTISER_KEYS,
    count_events,
    with_click_rate,
)


def attributed_clicks(log: DataFrame, max_lag_days: int = WEEK_DAYS) -> DataFrame:
    """Return every click with its last-touch impression for the same advertiser and device, if any.

    The impression may be from the same day or up to ``max_lag_days`` earlier. Ties within a day are
    broken by the greatest id, then the greatest position.

    To avoid joining clicks to all candidate impressions, the log is aggregated to one row per advertiser,
    device and day, the latest impression is forward-filled, and clicks are joined on those keys.
    """
    join_keys = [*DEVICE_ADVERTISER_KEYS, "day"]
    daily_activity = (
        filter_valid_dates(filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS))
        .groupBy(*join_keys)
        .agg(
            F.max(when(is_impression(), struct("day", "id", "ad_position"))).alias(
                "best"
            ),
            bool_or(is_click()).alias("clicked"),
        )
    )
    cumulative_window = Window.partitionBy(*DEVICE_ADVERTISER_KEYS).orderBy("day")
    lag_days = col("day") - col("winner.day")
    attributions = (
        daily_activity.withColumn(
            "winner", last("best", ignorenulls=True).over(cumulative_window)
        )
        .filter(col("clicked") & (lag_days <= max_lag_days))
        .select(
            *join_keys,
            col("winner.id").alias("impression_id"),
            col("winner.ad_position").alias("impression_position"),
            lag_days.alias("lag_days"),
        )
    )
    clicks = filter_valid_dates(log.filter(is_click())).select("id", *join_keys)
    return join_lookup(clicks, attributions, join_keys).select(
        col("id").alias("click_id"),
        "advertiser_id",
        "device_id",
        from_epoch_day("day").alias("click_date"),
        "impression_id",
        from_epoch_day(col("day") - col("lag_days")).alias("impression_date"),
        "impression_position",
        "lag_days",
    )


def shared_click_credit(log: DataFrame, max_lag_days: int = WEEK_DAYS) -> DataFrame:
    """Compute linear click attribution per advertiser and ad position.

    Each click is split evenly over the candidate impressions defined in :func:`attributed_clicks`.
    Last-touch attribution favours positions seen late; ``credited_click`` also credits earlier ones.

    Two windows avoid joining clicks to impressions: a lookback window computes each day's click credit
    per impression, and a lookahead window sums the credit that each impression receives.
    """
    counts = count_events(
        filter_valid_dates(filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS)),
        [*DEVICE_ADVERTISER_KEYS, "day", "ad_position"],
    )
    day_window = Window.partitionBy(*DEVICE_ADVERTISER_KEYS).orderBy("day")
    candidate_count = F.sum("pv").over(day_window.rangeBetween(-max_lag_days, 0))
    credit_per_impression = F.sum("pays").over(day_window.rangeBetween(0, max_lag_days))
    return (
        counts.withColumn("pays", try_divide("click", candidate_count))
        .withColumn(
            "credited_click", col("pv") * coalesce(credit_per_impression, lit(0.0))
        )
        .groupBy("advertiser_id", "ad_position")
        .agg(*sum_columns("pv", "click", "credited_click"))
    )


def wear_out(log: DataFrame) -> DataFrame:
    """Compute each advertiser's click rate by the device's number of impressions on earlier days.

    ``seen_before`` is the lower bound of a bucket of 0, 1, 2 to 3, 4 to 7 impressions and so on. A rate
    that declines across buckets indicates ad fatigue.
    """
    daily_counts = filter_valid_dates(
        count_events(
            filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS),
            [*DEVICE_ADVERTISER_KEYS, "log_date"],
        )
    )
    prior_impressions = F.sum("pv").over(
        Window.partitionBy(*DEVICE_ADVERTISER_KEYS).orderBy("day")
    ) - col("pv")
    highest_bit = F.pow(2.0, length(F.bin("earlier")) - 1).cast("bigint")
    bucket_counts = (
        daily_counts.withColumn("earlier", prior_impressions)
        .groupBy("advertiser_id", least("earlier", highest_bit).alias("seen_before"))
        .agg(count("*").alias("device_days"), *sum_columns("pv", "click"))
    )
    return with_click_rate(bucket_counts)
