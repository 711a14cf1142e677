"""Audience response: time to first click, click rate confidence intervals and rate change decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    posexplode,
    product,
    sqrt,
    try_divide,
    when,
)

from adtally.functions.dates import WEEK_DAYS, from_epoch_day, parse_day
from adtally.functions.measures import click_rate, sum_columns
from adtally.operators.filters import filter_valid_dates, filter_impressions_and_clicks
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS, count_events


def first_click_curve(log: DataFrame, end: str) -> DataFrame:
    """Estimate the share of each advertiser's devices that have clicked, by days since first impression.

    Uses the Kaplan-Meier estimator; devices that have not clicked by ``end`` are right-censored.
    """
    observed_events = filter_impressions_and_clicks(
        log, *DEVICE_ADVERTISER_KEYS
    ).filter(col("log_date") <= end)
    day = col("day")
    first_seen = F.min(when(col("pv") > 0, day)).over(
        Window.partitionBy(*DEVICE_ADVERTISER_KEYS)
    )
    reached_devices = (
        filter_valid_dates(
            count_events(observed_events, [*DEVICE_ADVERTISER_KEYS, "log_date"])
        )
        .withColumn("first_seen", first_seen)
        .filter(day >= col("first_seen"))
        .groupBy(*DEVICE_ADVERTISER_KEYS, "first_seen")
        .agg(F.min(when(col("click") > 0, day)).alias("first_click"))
    )
    day_offset = coalesce("first_click", lit(parse_day(end))) - col("first_seen")
    exit_counts = reached_devices.groupBy(
        "advertiser_id", day_offset.alias("day_offset")
    ).agg(count("*").alias("ended"), count("first_click").alias("clicked"))
    advertiser_window = Window.partitionBy("advertiser_id")
    survival_probability = product(1 - col("clicked") / col("at_risk")).over(
        advertiser_window.orderBy("day_offset")
    )
    at_risk = F.sum("ended").over(advertiser_window.orderBy(desc("day_offset")))
    return exit_counts.withColumn("at_risk", at_risk).select(
        "advertiser_id",
        "day_offset",
        "at_risk",
        "clicked",
        (col("ended") - col("clicked")).alias("censored"),
        (1 - survival_probability).alias("clicked_share"),
    )


def rate_intervals(log: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute a score interval for each advertiser's click rate, adjusted for clustering by device.

    ``design_effect`` is the ratio of the variance across devices to that expected of independent events.
    """
    pv = col("pv").cast("double")
    click = col("click").cast("double")
    n = col("device_count")
    # Aggregate devices with equal counts into one row to keep the per-advertiser window small.
    histogram = (
        count_events(
            filter_impressions_and_clicks(log, "advertiser_id"), DEVICE_ADVERTISER_KEYS
        )
        .groupBy("advertiser_id", "pv", "click")
        .agg(count("*").alias("device_count"))
    )
    advertiser_window = Window.partitionBy("advertiser_id")
    overall_rate = try_divide(
        F.sum(n * click).over(advertiser_window), F.sum(n * pv).over(advertiser_window)
    )
    totals = (
        histogram.withColumn("residual", click - pv * overall_rate)
        .groupBy("advertiser_id")
        .agg(
            *sum_columns("device_count"),
            *[F.sum(n * col(measure)).alias(measure) for measure in ("pv", "click")],
            F.sum(n * col("residual") ** 2).alias("squares"),
        )
        .filter(pv > 0)
    )
    design_effect = greatest(try_divide(n * col("squares"), (n - 1) * click), lit(1.0))
    center_offset = z**2 * design_effect / 2
    click_upper_bound = (
        click + center_offset + sqrt(center_offset * (2 * click + center_offset))
    )
    bounds = {
        "rate_low": click**2 / click_upper_bound / pv,
        "rate_high": click_upper_bound / pv,
    }
    return totals.withColumns(
        {"click_rate": click_rate(), "design_effect": design_effect, **bounds}
    ).drop("squares")


def weekly_rate_changes(log: DataFrame, week_start: str) -> DataFrame:
    """Decompose each advertiser's week-over-week change in click rate into three effects.

    ``within_effect`` comes from placements whose own rate changed, ``stray_effect`` from clicks on
    placements without impressions, and ``mix_effect`` from impressions shifting between placements.
    Weeks begin on the weekday of ``week_start``.
    """
    placement_keys = ["advertiser_id", "ad_position", "duration"]
    pv = col("pv")
    click = col("click")
    daily_counts = filter_valid_dates(
        count_events(
            filter_impressions_and_clicks(log, "advertiser_id"),
            [*placement_keys, "log_date"],
        )
    )
    week = col("day") - pmod(col("day") - parse_day(week_start), lit(WEEK_DAYS))
    is_previous_week = col("is_earlier")
    # Emit each row twice: once for its own week and once as the baseline for the next week.
    paired_weeks = (
        daily_counts.select(
            *placement_keys, pv, click, posexplode(array(week, week + WEEK_DAYS))
        )
        .withColumnsRenamed({"pos": "is_earlier", "col": "week"})
        .groupBy(*placement_keys, "week")
        .agg(
            *[
                F.sum(col(name) * (1 - is_previous_week)).alias(name)
                for name in ("pv", "click")
            ],
            *[
                F.sum(col(name) * is_previous_week).alias(f"past_{name}")
                for name in ("pv", "click")
            ],
        )
    )
    past_pv = col("past_pv")
    past_click = col("past_click")
    placement_rate_change = coalesce(
        try_divide(click, pv) - try_divide(past_click, past_pv), lit(0.0)
    )
    weekly_totals = paired_weeks.groupBy("advertiser_id", "week").agg(
        *sum_columns("pv", "click", "past_pv", "past_click"),
        F.sum(placement_rate_change * pv).alias("shift"),
        F.sum(placement_rate_change * past_pv).alias("past_shift"),
        F.sum(when(pv == 0, click).otherwise(0)).alias("stray"),
        F.sum(when(past_pv == 0, past_click).otherwise(0)).alias("past_stray"),
    )
    rate_change = click / pv - past_click / past_pv
    within_effect = (col("shift") / pv + col("past_shift") / past_pv) / 2
    orphan_click_effect = col("stray") / pv - col("past_stray") / past_pv
    return weekly_totals.filter((pv > 0) & (past_pv > 0)).select(
        "advertiser_id",
        from_epoch_day("week").alias("week_start"),
        (past_click / past_pv).alias("previous_rate"),
        (click / pv).alias("week_rate"),
        rate_change.alias("rate_change"),
        (rate_change - within_effect - orphan_click_effect).alias("mix_effect"),
        within_effect.alias("within_effect"),
        orphan_click_effect.alias("stray_effect"),
    )
