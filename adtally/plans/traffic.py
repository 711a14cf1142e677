"""Traffic reports by day, terminal and advertiser."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import advertisers, traffic
from adtally.operators import filters, metrics
from adtally.operators.ordering import order_by_key
from adtally.plans.settings import ADVERTISER, WEEK_END, WEEK_START
from adtally.plans.sql_parts import (
    AREA_NAMES,
    EVENT_COUNTS,
    DATED_LOG,
    LOG_FIELDS,
    SLOT,
    TERMINAL_TYPE,
    rate,
    slot_totals_sql,
)
from adtally.sources.lookup import load_lookup
from adtally.sources.tables import load_log_days, load_table


def advertiser_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one advertiser's rows from the log table. The filter is pushed down to the Parquet scan."""
    return filters.filter_advertiser_rows(
        load_table(spark, data_dir, "ad_log"), ADVERTISER
    )


ADVERTISER_ROWS_SQL = f"FROM ad_log WHERE advertiser_id = '{ADVERTISER}'"


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report from the log table, sorted by date."""
    return order_by_key(
        metrics.daily_metrics(load_table(spark, data_dir, "ad_log")), ["log_date"]
    )


DAILY_METRICS_SQL = f"""
SELECT log_date, {EVENT_COUNTS}, {rate()} AS click_rate FROM ad_log
WHERE view_type IS NOT NULL GROUP BY log_date
"""


def terminal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-slot terminal report from the full log table."""
    return metrics.terminal_report(load_table(spark, data_dir, "ad_log"))


TERMINAL_REPORT_SQL = slot_totals_sql("ad_log")


def week_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the report week by descending impressions, including clicks and click rate."""
    return traffic.rank_days(
        load_log_days(spark, data_dir, WEEK_START, WEEK_END), WEEK_START, WEEK_END
    )


WEEK_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY pv DESC, log_date) AS row_no, *, {rate()} AS click_rate
FROM (SELECT log_date, {EVENT_COUNTS} FROM ad_log
      WHERE view_type IS NOT NULL AND log_date BETWEEN '{WEEK_START}' AND '{WEEK_END}' GROUP BY ALL)
"""


def log_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add flags, terminal type and area name to events with a view type, for downstream reports."""
    log = load_table(spark, data_dir, "ad_log")
    return traffic.enrich_events(log, load_lookup(spark, data_dir))


LOG_ENRICHMENT_SQL = f"""
SELECT id, advertiser_id, log_date, area_id, area_name, terminal_id, {SLOT} AS slot,
    {TERMINAL_TYPE} AS terminal_type, (view_type = 1)::BIGINT AS pv, (view_type = 2)::BIGINT AS click
FROM ad_log LEFT JOIN {AREA_NAMES} USING (area_id) WHERE view_type IS NOT NULL
"""


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube: all metrics by day, advertiser and terminal type, with subtotals."""
    return traffic.build_dashboard_cube(load_table(spark, data_dir, "ad_log"))


METRICS_CUBE_SQL = f"""
SELECT grouping(log_date, advertiser_id, terminal_type)::INTEGER AS rolled_up, log_date,
    advertiser_id, terminal_type, {EVENT_COUNTS}, {rate()} AS click_rate,
    count(DISTINCT device_id) AS user_count
FROM (SELECT *, {TERMINAL_TYPE} AS terminal_type FROM ad_log WHERE view_type IS NOT NULL)
GROUP BY CUBE (log_date, advertiser_id, terminal_type) HAVING count(*) > 0
"""


def advertiser_terminal_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each advertiser's daily impressions and clicks by terminal type."""
    return advertisers.terminal_pivot(load_table(spark, data_dir, "ad_log"))


ADVERTISER_TERMINAL_PIVOT_SQL = f"""
SELECT advertiser_id, log_date,
    count(*) FILTER (slot = 0 AND view_type = 1) AS mobile_pv,
    count(*) FILTER (slot = 0 AND view_type = 2) AS mobile_click,
    count(*) FILTER (slot = 1 AND view_type = 1) AS pc_pv,
    count(*) FILTER (slot = 1 AND view_type = 2) AS pc_click,
    count(*) FILTER (slot = 2 AND view_type = 1) AS wechat_pv,
    count(*) FILTER (slot = 2 AND view_type = 2) AS wechat_click,
    count(*) FILTER (slot = 3 AND view_type = 1) AS unknown_pv,
    count(*) FILTER (slot = 3 AND view_type = 2) AS unknown_click
FROM (SELECT *, {SLOT} AS slot FROM ad_log WHERE view_type IS NOT NULL) GROUP BY ALL
"""


def placement_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rate by ad position and length, with lift over each advertiser's overall rate."""
    return advertisers.placement_lift(load_table(spark, data_dir, "ad_log"))


PLACEMENT_PERFORMANCE_SQL = f"""
WITH events AS (
    SELECT *, CASE WHEN regexp_full_match(duration, '[0-9]{{1,9}}') THEN duration::INTEGER END AS s
    FROM ad_log WHERE view_type IS NOT NULL),
placements AS (
    SELECT advertiser_id, ad_position, CASE WHEN s <= 15 THEN 'short' WHEN s <= 30 THEN 'medium'
        WHEN s > 30 THEN 'long' ELSE 'unknown' END AS length_band, {EVENT_COUNTS}
    FROM events GROUP BY ALL),
overall AS (SELECT advertiser_id, {EVENT_COUNTS} FROM events GROUP BY ALL)
SELECT p.*, {rate('p.click', 'p.pv')} AS click_rate,
    CASE WHEN p.pv > 0 AND o.click > 0 THEN (p.click / p.pv) / (o.click / o.pv) END AS lift
FROM placements p JOIN overall o ON p.advertiser_id IS NOT DISTINCT FROM o.advertiser_id
"""


def advertiser_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery per advertiser, with day-over-day change, 7-day and running totals."""
    return advertisers.delivery_trend(load_table(spark, data_dir, "ad_log"))


ADVERTISER_TREND_SQL = f"""
WITH days AS (
    SELECT advertiser_id, log_date, day, {EVENT_COUNTS} FROM {DATED_LOG}
    WHERE view_type IS NOT NULL GROUP BY ALL)
SELECT d.advertiser_id, d.log_date, d.pv, d.click,
    (d.pv - coalesce(sum(e.pv) FILTER (d.day - e.day = 1), 0))::BIGINT AS pv_change,
    (sum(e.pv) FILTER (d.day - e.day < 7))::BIGINT AS pv_7d,
    (sum(e.click) FILTER (d.day - e.day < 7))::BIGINT AS click_7d,
    {rate('click_7d', 'pv_7d')} AS click_rate_7d, sum(e.pv)::BIGINT AS pv_to_date
FROM days d JOIN days e ON d.advertiser_id = e.advertiser_id AND e.day <= d.day
GROUP BY d.advertiser_id, d.log_date, d.pv, d.click
"""


def click_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an advertiser's clicks deviate significantly from its trailing 7-day baseline."""
    return advertisers.click_anomalies(
        load_table(spark, data_dir, "ad_log"), threshold=3.29
    )


CLICK_RATE_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT advertiser_id, log_date, day, {EVENT_COUNTS} FROM {DATED_LOG}
    WHERE view_type IN (1, 2) GROUP BY ALL),
based AS (
    SELECT d.advertiser_id, d.log_date, d.pv, d.click,
        sum(e.pv)::BIGINT AS base_pv, sum(e.click)::BIGINT AS base_click
    FROM days d JOIN days e ON d.advertiser_id = e.advertiser_id AND d.day - e.day BETWEEN 1 AND 7
    GROUP BY ALL HAVING base_pv > 0)
SELECT *, pv * base_click / base_pv AS expected_click,
    (click - expected_click) / sqrt(expected_click + 1) AS score
FROM based WHERE abs(score) > 3.29
"""


def billable_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each advertiser's daily clicks into resent, anonymous, burst and billable counts."""
    return advertisers.billable_clicks(
        load_table(spark, data_dir, "ad_log"), burst_size=5
    )


BILLABLE_CLICK_REPORT_SQL = f"""
WITH clicks AS (
    SELECT *, row_number() OVER (PARTITION BY {LOG_FIELDS}) > 1 AS resent FROM ad_log
    WHERE view_type = 2 AND advertiser_id IS NOT NULL AND log_date IS NOT NULL),
classed AS (
    SELECT *, CASE WHEN resent THEN 'resent' WHEN coalesce(device_id, '') = '' THEN 'anonymous'
        WHEN count(*) FILTER (NOT resent) OVER (PARTITION BY advertiser_id, log_date, device_id) >= 5
        THEN 'burst' ELSE 'billable' END AS kind
    FROM clicks)
SELECT advertiser_id, log_date, count(*) AS click, count(*) FILTER (kind = 'resent') AS resent_click,
    count(*) FILTER (kind = 'anonymous') AS anonymous_click,
    count(*) FILTER (kind = 'burst') AS burst_click,
    count(*) FILTER (kind = 'billable') AS billable_click
FROM classed GROUP BY ALL
"""
