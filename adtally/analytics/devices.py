"""Device-level activity over time. A device is used as a proxy for a user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from adtally.functions.dates import from_epoch_day
from adtally.functions.measures import event_counts, sum_columns
from adtally.operators.filters import filter_valid_dates, filter_not_null
from adtally.operators.metrics import count_events, get_latest_per_key
from adtally.operators.ordering import (
    order_by_pv_click,
    with_row_number,
    with_top_click,
)

SAMPLE_HASH_BUCKETS = 2**32


def get_latest_device_records(log: DataFrame) -> DataFrame:
    """Return each device's latest full record by ``file_date``, ``log_date``, then the other columns."""
    return get_latest_per_key(
        filter_not_null(log, "device_id"), ["device_id"], ["file_date", "log_date"]
    )


def rank_devices(log: DataFrame) -> DataFrame:
    """Rank all devices by impressions, then clicks, and add each tie group's maximum click count."""
    counts = count_events(filter_not_null(log, "device_id"), ["device_id"])
    return with_top_click(with_row_number(order_by_pv_click(counts)))


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of devices first seen on the same day."""
    device_days = filter_valid_dates(
        filter_not_null(log, "device_id").select("device_id", "log_date").distinct()
    )
    cohort_activity = (
        device_days.withColumn(
            "cohort", F.min("day").over(Window.partitionBy("device_id"))
        )
        .groupBy("cohort", "day")
        .agg(count("*").alias("active_devices"))
    )
    # The whole cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        from_epoch_day("cohort").alias("cohort_date"),
        (col("day") - col("cohort")).alias("day_offset"),
        "active_devices",
        cohort_size.alias("cohort_size"),
        (col("active_devices") / cohort_size).alias("retention"),
    )


def activity_spells(log: DataFrame) -> DataFrame:
    """Sessionize each device's activity into runs of consecutive days, as the log has no timestamps."""
    daily_counts = filter_valid_dates(
        filter_not_null(log, "device_id")
        .groupBy("device_id", "log_date")
        .agg(*event_counts())
    )
    # Gaps and islands: day minus row number is constant within a run of consecutive days.
    session_key = col("day") - row_number().over(
        Window.partitionBy("device_id").orderBy("day")
    )
    return (
        daily_counts.withColumn("spell", session_key)
        .groupBy("device_id", "spell")
        .agg(
            from_epoch_day(F.min("day")).alias("start_date"),
            from_epoch_day(F.max("day")).alias("end_date"),
            count("*").cast("int").alias("day_count"),
            *sum_columns("pv", "click"),
        )
        .drop("spell")
    )


def sample_by_device(log: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a hash-sampled ``fraction`` of the devices.

    Sampling depends only on the device id and the seed, so it is independent of activity and stable
    across runs and as data is added. A larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    hash_bucket = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), "device_id"), 32
    )
    return filter_not_null(log, "device_id").filter(
        hash_bucket < fraction * SAMPLE_HASH_BUCKETS
    )


def compute_device_totals(log: DataFrame) -> DataFrame:
    """Count rows (of any view type), impressions and clicks per device."""
    return log.groupBy("device_id").agg(count("*").alias("row_count"), *event_counts())
