"""Delivery, click and billing metrics per advertiser."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from adtally.analytics.quality import deduplicate_events
from adtally.functions.dates import WEEK_DAYS
from adtally.functions.measures import click_rate, event_counts, is_click, is_impression
from adtally.functions.terminals import TERMINAL_CLASSES, TerminalClasses, terminal_slot
from adtally.operators.filters import (
    filter_valid_dates,
    filter_not_null,
    filter_impressions_and_clicks,
    drop_null_view_types,
)
from adtally.operators.metrics import count_events, with_click_rate
from adtally.sources.layouts import PERIOD_REPORT

# Inclusive upper bounds, in seconds, of the short and medium ad length bands.
SHORT_AD_SECONDS = 15
MEDIUM_AD_SECONDS = 30


def terminal_pivot(
    log: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Count impressions and clicks per advertiser and day, pivoted by terminal class."""
    count_exprs = [
        count_if((col("slot") == slot) & is_event_type).alias(
            f"{label.lower()}_{measure}"
        )
        for slot, label in enumerate([*classes, "unknown"])
        for measure, is_event_type in (("pv", is_impression()), ("click", is_click()))
    ]
    events = drop_null_view_types(log).withColumn("slot", terminal_slot(classes))
    return events.groupBy("advertiser_id", "log_date").agg(*count_exprs)


def compute_advertiser_totals(log: DataFrame) -> DataFrame:
    """Compute impressions, clicks, click rate, and distinct device and date counts per advertiser."""
    totals = (
        drop_null_view_types(log)
        .groupBy("advertiser_id")
        .agg(
            *event_counts(),
            count_distinct("device_id").alias("user_count"),
            count_distinct("log_date").alias("day_count"),
        )
    )
    return with_click_rate(totals).select(*PERIOD_REPORT.names)


def placement_lift(log: DataFrame) -> DataFrame:
    """Compute click rate by ad position and length, and its ``lift`` over the advertiser's overall rate."""
    duration_seconds = when(
        col("duration").rlike(r"\A[0-9]{1,9}\z"), col("duration").try_cast("int")
    )
    length_band = (
        when(duration_seconds.isNull(), "unknown")
        .when(duration_seconds <= SHORT_AD_SECONDS, "short")
        .when(duration_seconds <= MEDIUM_AD_SECONDS, "medium")
        .otherwise("long")
    )
    placement_counts = count_events(
        log.withColumn("length_band", length_band),
        ["advertiser_id", "ad_position", "length_band"],
    )
    advertiser_window = Window.partitionBy("advertiser_id")
    overall_rate = try_divide(
        F.sum("click").over(advertiser_window), F.sum("pv").over(advertiser_window)
    )
    lift = try_divide(try_divide("click", "pv"), overall_rate)
    return with_click_rate(placement_counts).withColumn("lift", lift)


def delivery_trend(log: DataFrame) -> DataFrame:
    """Compute daily advertiser counts with day-over-day change, rolling 7-day totals and a running total."""
    day_window = _advertiser_day_window()
    week_window = day_window.rangeBetween(1 - WEEK_DAYS, 0)
    previous_day_pv = coalesce(
        F.sum("pv").over(day_window.rangeBetween(-1, -1)), lit(0)
    )
    trend = _count_daily_advertiser_events(
        filter_not_null(log, "advertiser_id")
    ).select(
        "advertiser_id",
        "log_date",
        "pv",
        "click",
        (col("pv") - previous_day_pv).alias("pv_change"),
        F.sum("pv").over(week_window).alias("pv_7d"),
        F.sum("click").over(week_window).alias("click_7d"),
        F.sum("pv").over(day_window).alias("pv_to_date"),
    )
    weekly_rate = click_rate("click_7d", "pv_7d").alias("click_rate_7d")
    return trend.select(*trend.columns[:-1], weekly_rate, "pv_to_date")


def click_anomalies(log: DataFrame, threshold: float = 3.29) -> DataFrame:
    """Find days on which an advertiser's clicks deviate from the baseline of the previous 7 days.

    ``score`` is observed minus expected clicks in Poisson standard deviations, smoothed for small
    counts. The default threshold gives a false positive on about one day in a thousand.
    """
    baseline_window = _advertiser_day_window().rangeBetween(-WEEK_DAYS, -1)
    daily_counts = _count_daily_advertiser_events(
        filter_impressions_and_clicks(log, "advertiser_id")
    ).withColumns(
        {
            "base_pv": F.sum("pv").over(baseline_window),
            "base_click": F.sum("click").over(baseline_window),
        }
    )
    expected_clicks = try_divide(
        col("pv").cast("double") * col("base_click"), "base_pv"
    )
    score = (col("click") - expected_clicks) / sqrt(expected_clicks + 1)
    scored_days = daily_counts.drop("day").withColumns(
        {"expected_click": expected_clicks, "score": score}
    )
    return scored_days.filter(F.abs("score") > threshold)


def billable_clicks(log: DataFrame, burst_size: int = 5) -> DataFrame:
    """Classify each advertiser's daily clicks as re-sent (duplicate), anonymous, burst or billable.

    A burst is ``burst_size`` or more distinct clicks from one device on one advertiser in a day.
    """
    group_keys = ["advertiser_id", "log_date"]
    device_counts = (
        deduplicate_events(filter_not_null(log.filter(is_click()), *group_keys))
        .groupBy(*group_keys, "device_id")
        .agg(F.sum("copies").alias("rows"), count("*").alias("events"))
    )
    distinct_clicks = col("events")
    click_category = (
        when(coalesce("device_id", lit("")) == "", "anonymous")
        .when(distinct_clicks >= burst_size, "burst")
        .otherwise("billable")
    )
    return device_counts.groupBy(*group_keys).agg(
        F.sum("rows").alias("click"),
        F.sum(col("rows") - distinct_clicks).alias("resent_click"),
        *[
            F.sum(when(click_category == name, distinct_clicks).otherwise(0)).alias(
                f"{name}_click"
            )
            for name in ("anonymous", "burst", "billable")
        ],
    )


def _count_daily_advertiser_events(log: DataFrame) -> DataFrame:
    return filter_valid_dates(count_events(log, ["advertiser_id", "log_date"]))


def _advertiser_day_window() -> WindowSpec:
    return Window.partitionBy("advertiser_id").orderBy("day")
