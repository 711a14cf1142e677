"""Exact reach (distinct devices) and frequency metrics per advertiser or area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    getbit,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from adtally.functions.dates import WEEK_DAYS, to_epoch_day, from_epoch_day
from adtally.functions.measures import event_counts, is_impression, sum_columns
from adtally.functions.terminals import TERMINAL_CLASSES, TerminalClasses, slot_bit
from adtally.operators.filters import (
    filter_valid_dates,
    filter_not_null,
    filter_impressions,
    filter_impressions_and_clicks,
)
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS, count_events


def frequency_distribution(log: DataFrame) -> DataFrame:
    """Count devices, and devices that clicked, per advertiser and impression frequency."""
    reached_devices = count_events(
        filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS),
        DEVICE_ADVERTISER_KEYS,
    ).filter(col("pv") > 0)
    histogram = reached_devices.groupBy(
        "advertiser_id", col("pv").alias("frequency")
    ).agg(
        count("*").alias("device_count"),
        count_if(col("click") > 0).alias("clicking_devices"),
    )
    # n impressions yield fewer than sqrt(2n) distinct frequencies, so the window partitions are small.
    cumulative_window = Window.partitionBy("advertiser_id").orderBy(desc("frequency"))
    return histogram.withColumn(
        "devices_at_least", F.sum("device_count").over(cumulative_window)
    )


def frequency_percentiles(
    log: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of each advertiser's impressions per device, as columns ``p50`` and so on.

    Frequencies are small integers, so their histogram is as compact as a quantile sketch while being
    exact. A percentile is the lowest frequency that covers that share of the devices.
    """
    histogram = frequency_distribution(filter_impressions(log)).withColumn(
        "reach", F.max("devices_at_least").over(Window.partitionBy("advertiser_id"))
    )
    reach = col("reach")
    frequency = col("frequency")
    cumulative_devices = reach - col("devices_at_least") + col("device_count")
    return histogram.groupBy("advertiser_id").agg(
        F.max(reach).alias("device_count"),
        *[
            F.min(when(100 * cumulative_devices >= p * reach, frequency)).alias(f"p{p}")
            for p in percents
        ],
        F.max(frequency).alias("max_frequency"),
    )


def reach_curve(log: DataFrame) -> DataFrame:
    """Compute daily, incremental and cumulative reach per advertiser and day."""
    device_days = (
        filter_valid_dates(filter_impressions(log, *DEVICE_ADVERTISER_KEYS))
        .select(*DEVICE_ADVERTISER_KEYS, "day")
        .distinct()
    )
    is_first = (
        row_number().over(Window.partitionBy(*DEVICE_ADVERTISER_KEYS).orderBy("day"))
        == 1
    )
    daily_reach = (
        device_days.withColumn("is_first", is_first)
        .groupBy("advertiser_id", "day")
        .agg(count("*").alias("day_reach"), count_if("is_first").alias("new_devices"))
    )
    cumulative_window = Window.partitionBy("advertiser_id").orderBy("day")
    return daily_reach.select(
        "advertiser_id",
        from_epoch_day("day").alias("log_date"),
        "day_reach",
        "new_devices",
        F.sum("new_devices").over(cumulative_window).alias("reach_to_date"),
    )


def rolling_users(log: DataFrame, period: int = WEEK_DAYS) -> DataFrame:
    """Count each area's distinct devices per day and over the trailing ``period`` days.

    Each visit opens an interval that ends after ``period`` days or at the device's next visit, if sooner.
    A running sum of starts minus ends gives exact counts without exploding visits into one row per day.
    """
    visitor_keys = ["device_id", "area_id"]
    visits = (
        filter_valid_dates(filter_not_null(log, *visitor_keys))
        .select(*visitor_keys, "day")
        .distinct()
    )
    next_visit_day = lead("day").over(Window.partitionBy(*visitor_keys).orderBy("day"))
    daily_changes = (
        visits.withColumn("end", least(col("day") + period, next_visit_day))
        .select("area_id", posexplode(array("day", "end")).alias("is_end", "day"))
        .groupBy("area_id", "day")
        .agg(
            count_if(col("is_end") == 0).alias("day_users"),
            F.sum("is_end").alias("ends"),
        )
    )
    cumulative_window = Window.partitionBy("area_id").orderBy("day")
    week_users = (
        F.sum(col("day_users") - col("ends"))
        .over(cumulative_window)
        .alias("week_users")
    )
    return (
        daily_changes.select(
            "area_id", from_epoch_day("day").alias("log_date"), "day_users", week_users
        )
        .filter(col("day_users") > 0)
        .withColumn("stickiness", col("day_users") / col("week_users"))
    )


def unresponsive_devices(log: DataFrame, min_impressions: int = 3) -> DataFrame:
    """Find each advertiser's devices with at least ``min_impressions`` impressions and no clicks."""
    last_impression_day = F.max(when(is_impression(), to_epoch_day("log_date")))
    return (
        filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS)
        .groupBy(*DEVICE_ADVERTISER_KEYS)
        .agg(*event_counts(), from_epoch_day(last_impression_day).alias("last_seen"))
        .filter((col("pv") >= min_impressions) & (col("click") == 0))
        .select("advertiser_id", "device_id", "pv", "last_seen")
    )


def frequency_cap_effects(log: DataFrame, highest_cap: int = 10) -> DataFrame:
    """Estimate the effect on each advertiser of daily frequency caps from 1 to ``highest_cap``.

    The log has no timestamps, so a device's daily clicks are assumed to be spread evenly over that
    day's impressions; ``clicks_at_risk`` are the clicks allocated to impressions above the cap.
    """
    device_days = count_events(
        filter_impressions_and_clicks(log, *DEVICE_ADVERTISER_KEYS, "log_date"),
        [*DEVICE_ADVERTISER_KEYS, "log_date"],
    )
    histogram = (
        device_days.filter(col("pv") > 0)
        .groupBy("advertiser_id", col("pv").alias("frequency"))
        .agg(count("*").alias("device_days"), *sum_columns("click"))
    )
    device_day_count = col("device_days")
    frequency = col("frequency")
    excess_pv = greatest(frequency - col("daily_cap"), lit(0))
    return (
        histogram.withColumn("daily_cap", explode(sequence(lit(1), lit(highest_cap))))
        .groupBy("advertiser_id", "daily_cap")
        .agg(
            F.sum(device_day_count * frequency).alias("pv"),
            F.sum(device_day_count * excess_pv).alias("saved_pv"),
            F.sum(when(excess_pv > 0, device_day_count).otherwise(0)).alias(
                "capped_device_days"
            ),
            F.sum(col("click") * (excess_pv / frequency)).alias("clicks_at_risk"),
        )
    )


def screen_combinations(
    log: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Break down each advertiser's reach by the combination of terminal classes a device saw it on.

    ``screens`` is a label such as ``Mobile+PC``. A row with a single class is that class's exclusive reach.
    """
    impressions = filter_impressions(log, *DEVICE_ADVERTISER_KEYS).withColumn(
        "slots", slot_bit(classes)
    )
    combinations = (
        impressions.groupBy(*DEVICE_ADVERTISER_KEYS)
        .agg(bit_or("slots").alias("slots"), count("*").alias("pv"))
        .groupBy("advertiser_id", "slots")
        .agg(count("*").alias("device_count"), *sum_columns("pv"))
    )
    labels = [
        when(getbit("slots", lit(slot)) == 1, label)
        for slot, label in enumerate([*classes, "Unknown"])
    ]
    reach = F.sum("device_count").over(Window.partitionBy("advertiser_id"))
    return combinations.select(
        "advertiser_id",
        concat_ws("+", *labels).alias("screens"),
        "device_count",
        "pv",
        (col("device_count") / reach).alias("reach_share"),
    )
