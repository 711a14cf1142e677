"""Model plans. Predictive models train on data through the report week and are evaluated on later data."""

from pyspark.sql import DataFrame, SparkSession

from adtally.models.click_rate import predict_click_rates
from adtally.models.factors import fit_rate_factors
from adtally.models.forecast import get_forecast_period, forecast_weekly_impressions
from adtally.models.invalid_traffic import assess_device_risk
from adtally.models.lookalikes import find_likely_clickers
from adtally.models.nowcast import nowcast_impressions
from adtally.models.segments import assign_audience_segments
from adtally.plans.settings import NEXT_WEEK_START, WEEK_END
from adtally.sources.tables import load_log_days, load_table

HISTORY_WEEKS = 3


def click_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effect of each advertiser, ad position and area on the click rate."""
    return fit_rate_factors(load_table(spark, data_dir, "ad_log"), sweeps=10)


def click_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual click rates for each placement in the holdout period."""
    return predict_click_rates(load_table(spark, data_dir, "ad_log"), NEXT_WEEK_START)


def impression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each advertiser's daily impressions for the next week from three weeks of history."""
    date_range = get_forecast_period(NEXT_WEEK_START, HISTORY_WEEKS)
    return forecast_weekly_impressions(
        load_log_days(spark, data_dir, *date_range), NEXT_WEEK_START, HISTORY_WEEKS
    )


def impression_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's final daily impressions for the report week, including late arrivals."""
    return nowcast_impressions(
        load_table(spark, data_dir, "ad_log"), WEEK_END, horizon_days=7
    )


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into eight segments by advertiser exposure."""
    return assign_audience_segments(load_table(spark, data_dir, "ad_log"), segments=8)


def lookalike_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 devices most likely to click each advertiser's ads, excluding its past clickers."""
    return find_likely_clickers(
        load_table(spark, data_dir, "ad_log"), NEXT_WEEK_START, size=100
    )


def invalid_traffic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's anomaly score relative to baseline behaviour in the log."""
    return assess_device_risk(load_table(spark, data_dir, "ad_log"))
