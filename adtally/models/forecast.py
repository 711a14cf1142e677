"""Forecast each advertiser's daily impressions for the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from adtally.functions.dates import WEEK_DAYS, from_epoch_day, format_day, parse_day
from adtally.operators.filters import (
    filter_date_range,
    filter_valid_dates,
    filter_impressions,
)

# Prior weight of the network-wide day-of-week seasonality, as a pseudo-count of impressions.
WEEKDAY_PRIOR = 150
# Standard deviation of the zero-mean prior on an advertiser's weekly growth rate.
GROWTH_PRIOR_STDDEV = 0.12


def forecast_weekly_impressions(
    log: DataFrame, first_day: str, history_weeks: int = 3
) -> DataFrame:
    """Forecast the seven days starting at ``first_day`` using the preceding ``history_weeks`` weeks.

    Each advertiser's weekly mean is extrapolated by its weekly growth rate and distributed across
    days by its day-of-week seasonality. The less data an advertiser has, the more its growth is
    shrunk towards zero and its seasonality towards that of the whole network.

    Returns:
        One row per forecast day for each advertiser with history, with ``actual_pv`` (0 for days
        that the log does not cover yet), ``baseline_pv`` (the historical daily mean) and
        ``forecast_pv``.
    """
    if history_weeks < 2:
        raise ValueError("growth cannot be learned from less than two weeks")
    history_days = history_weeks * WEEK_DAYS
    start_day = parse_day(first_day) - history_days
    day_index, pv = col("index"), col("pv")
    recent_events = filter_date_range(
        log, *get_forecast_period(first_day, history_weeks)
    )
    daily_series = _build_daily_series(
        recent_events, start_day, history_days + WEEK_DAYS
    ).withColumns(
        {
            "weekday": day_index % WEEK_DAYS,
            "week": floor(day_index / WEEK_DAYS) - (history_weeks - 1) / 2,
            "past_pv": when(day_index < history_days, pv),
        }
    )
    advertiser_window = Window.partitionBy("advertiser_id")
    advertiser_stats = {
        "history": F.sum("past_pv").over(advertiser_window),
        "total": F.sum("past_pv").over(advertiser_window),
        "tilt": F.sum(col("past_pv") * col("week")).over(advertiser_window),
        "own_weekday": F.sum("past_pv").over(
            Window.partitionBy("advertiser_id", "weekday")
        ),
    }
    features = (
        daily_series.withColumns(advertiser_stats)
        .filter((day_index >= history_days) & (col("history") > 0))
        .withColumn(
            "network_share", _network_sum("own_weekday") / _network_sum("total")
        )
    )

    total = col("total")
    weekly_mean = total / history_weeks
    week_sum_squares = history_weeks * (history_weeks**2 - 1) / 12
    growth = col("tilt") / (week_sum_squares * weekly_mean + GROWTH_PRIOR_STDDEV**-2)
    weekday_prior = WEEKDAY_PRIOR * col("network_share")
    weekday_share = (col("own_weekday") + weekday_prior) / (total + WEEKDAY_PRIOR)
    weekly_forecast = weekly_mean * greatest(1 + growth * col("week"), lit(0.0))
    return features.select(
        "advertiser_id",
        from_epoch_day(day_index + start_day).alias("log_date"),
        pv.alias("actual_pv"),
        (col("history") / history_days).alias("baseline_pv"),
        (weekly_forecast * weekday_share).alias("forecast_pv"),
    )


def get_forecast_period(first_day: str, history_weeks: int) -> tuple[str, str]:
    """Return the inclusive date range read by :func:`forecast_weekly_impressions`."""
    day = parse_day(first_day)
    return format_day(day - history_weeks * WEEK_DAYS), format_day(day + WEEK_DAYS - 1)


def _network_sum(column: str) -> Column:
    """Sum a column across all advertisers, assuming one row per advertiser and weekday."""
    return F.sum(column).over(Window.partitionBy("weekday"))


def _build_daily_series(log: DataFrame, start_day: int, num_days: int) -> DataFrame:
    """Count impressions per advertiser and ``index`` (days since ``start_day``), filling gaps with 0."""
    counts = (
        filter_valid_dates(
            filter_impressions(log, "advertiser_id")
            .groupBy("advertiser_id", "log_date")
            .count()
        )
        .groupBy("advertiser_id")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("by_day"))
    )
    date_spine = counts.withColumn(
        "index", explode(sequence(lit(0), lit(num_days - 1)))
    )
    pv = coalesce(try_element_at("by_day", col("index") + start_day), lit(0))
    return date_spine.select("advertiser_id", "index", pv.alias("pv"))
