"""Approximate audience metrics from sketches and device sampling."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import devices, reach, sketches
from adtally.jobs import summaries
from adtally.plans.audience import CONTACT_COUNTS_SQL
from adtally.plans.sql_parts import EVENT_COUNTS, DATED_LOG
from adtally.session import scratch_path
from adtally.sources.tables import load_table, table_path


def approx_area_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users from stored sketches at the day-area, day, area and overall grains."""
    log_path = table_path(data_dir, "ad_log")
    output_path = scratch_path(spark, "area-sketches")
    return sketches.estimate_area_users(
        summaries.store_area_sketches(spark, log_path, output_path)
    )


EXACT_AREA_USERS_SQL = """
SELECT ['day_area', 'day', 'area', 'all'][grouping(log_date, area_id) + 1] AS grain, log_date,
    area_id, count(DISTINCT device_id) AS user_count
FROM ad_log WHERE log_date IS NOT NULL AND area_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY CUBE (log_date, area_id) HAVING user_count > 0
"""


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's trailing seven-day reach from daily sketches."""
    daily_sketches_df = sketches.build_advertiser_day_sketches(
        load_table(spark, data_dir, "ad_log")
    )
    return sketches.estimate_weekly_reach(daily_sketches_df)


EXACT_ROLLING_REACH_SQL = f"""
WITH seen AS (FROM {DATED_LOG} WHERE view_type = 1 AND device_id IS NOT NULL)
SELECT d.advertiser_id, d.log_date, count(*) AS pv_7d, count(DISTINCT s.device_id) AS reach_7d
FROM (SELECT DISTINCT advertiser_id, log_date, day FROM seen) d
JOIN seen s ON s.advertiser_id = d.advertiser_id AND d.day - s.day BETWEEN 0 AND 6 GROUP BY ALL
"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate combined reach and overlap for all advertiser pairs from per-advertiser sketches."""
    audience_sketches_df = sketches.build_audience_sketches(
        load_table(spark, data_dir, "ad_log")
    )
    return sketches.estimate_audience_overlaps(audience_sketches_df)


EXACT_AUDIENCE_UNIONS_SQL = f"""
WITH audiences AS (
    SELECT advertiser_id, list(device_id) AS devices FROM ({CONTACT_COUNTS_SQL}) GROUP BY ALL)
SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b,
    list_unique(a.devices || b.devices)::BIGINT AS union_devices,
    len(a.devices) + len(b.devices) - union_devices AS shared_devices
FROM audiences a JOIN audiences b ON a.advertiser_id < b.advertiser_id
"""


def approx_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 impressions per device, for setting frequency caps."""
    return reach.frequency_percentiles(
        load_table(spark, data_dir, "ad_log"), percents=(50, 90, 99)
    )


APPROX_FREQUENCY_QUANTILES_SQL = f"""
SELECT advertiser_id, n AS device_count, f[(50 * n + 99) // 100] AS p50,
    f[(90 * n + 99) // 100] AS p90, f[(99 * n + 99) // 100] AS p99, f[n] AS max_frequency
FROM (SELECT advertiser_id, count(*) AS n, list(pv ORDER BY pv) AS f
      FROM ({CONTACT_COUNTS_SQL}) GROUP BY ALL)
"""


def device_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a deterministic 10% device sample and return per-device totals."""
    log_path = table_path(data_dir, "ad_log")
    output_path = scratch_path(spark, "panel")
    return devices.compute_device_totals(
        summaries.store_device_panel(spark, log_path, output_path, share=0.1, seed=0)
    )


DEVICE_TOTALS_SQL = f"""
SELECT device_id, count(*) AS row_count, {EVENT_COUNTS} FROM ad_log WHERE device_id IS NOT NULL GROUP BY ALL
"""
