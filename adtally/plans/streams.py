"""Streaming jobs. Each processes all available input and returns its output as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from adtally.plans.areas import AREA_MERGE_BY_DAY_SQL, NAMED_AREA_TOTALS_SQL
from adtally.plans.settings import ADVERTISER
from adtally.plans.sql_parts import (
    EVENT_COUNTS,
    DATED_LOG,
    LOG_FIELDS,
    PARSED_LOG_LINES,
    SLOT,
    TERMINAL_TYPE,
    rate,
    parse_date_sql,
)
from adtally.plans.words import WORD_COUNT_SQL
from adtally.session import scratch_path
from adtally.sources.layouts import LOG
from adtally.sources.lookup import load_lookup
from adtally.sources.tables import stream_table
from adtally.streaming import feeds, reports
from adtally.streaming.outputs import read_report
from adtally.streaming.runtime import await_queries


def stream_advertiser_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one advertiser's raw log lines from the stream."""
    lines = stream_table(spark, data_dir, "ad_log_lines")
    output = scratch_path(spark, "feed")
    await_queries(feeds.feed_advertiser(lines, output, ADVERTISER))
    return feeds.read_advertiser_feed(spark, output)


STREAM_ADVERTISER_EXTRACT_SQL = f"""
SELECT file_name, raw_line FROM {PARSED_LOG_LINES}
WHERE field_count = 9 AND advertiser_id = '{ADVERTISER}'
"""


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily report from raw log lines."""
    lines = stream_table(spark, data_dir, "ad_log_lines")
    output = scratch_path(spark, "daily")
    await_queries(reports.keep_daily_report(lines, output))
    return read_report(spark, output)


STREAM_DAILY_METRICS_SQL = f"""
SELECT log_date, {EVENT_COUNTS}, {rate()} AS click_rate FROM {PARSED_LOG_LINES}
WHERE field_count >= 9 AND view_type IS NOT NULL GROUP BY log_date
"""


def stream_terminal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per terminal type, accepting events up to two days late."""
    log = stream_table(spark, data_dir, "ad_log")
    output = scratch_path(spark, "terminals")
    await_queries(reports.keep_terminal_report(log, output, grace_days=2))
    return read_report(spark, output)


STREAM_TERMINAL_REPORT_SQL = f"""
SELECT log_date, {SLOT} AS slot, {TERMINAL_TYPE} AS terminal_type,
    count(*) FILTER (view_type = 1 AND delay <= 2) AS pv,
    count(*) FILTER (view_type = 2 AND delay <= 2) AS click, count(*) FILTER (delay > 2) AS late_rows
FROM (SELECT *, {parse_date_sql('file_date')} - day AS delay FROM {DATED_LOG})
WHERE view_type IS NOT NULL AND delay IS NOT NULL GROUP BY ALL
"""


def stream_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the area report from log events, with area names and exact user counts."""
    log = stream_table(spark, data_dir, "ad_log")
    output = scratch_path(spark, "areas")
    await_queries(reports.keep_area_report(log, load_lookup(spark, data_dir), output))
    return read_report(spark, output)


STREAM_AREA_REPORT_SQL = NAMED_AREA_TOTALS_SQL


def stream_area_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the area traffic and audience streams into one table, regardless of arrival order."""
    traffic = stream_table(spark, data_dir, "area_traffic")
    audience = stream_table(spark, data_dir, "area_audience")
    output = scratch_path(spark, "area-merge")
    await_queries(reports.keep_area_merge(traffic, audience, output))
    return read_report(spark, output)


STREAM_AREA_MERGE_SQL = AREA_MERGE_BY_DAY_SQL


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts from a text stream."""
    lines = stream_table(spark, data_dir, "word_lines")
    output = scratch_path(spark, "words")
    await_queries(reports.keep_word_counts(lines, output))
    return read_report(spark, output)


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log events, regardless of how late the duplicates arrive."""
    log = stream_table(spark, data_dir, "ad_log")
    output = scratch_path(spark, "events")
    await_queries(feeds.feed_distinct_events(log, output))
    return feeds.read_feed(spark, output, LOG)


STREAM_EVENT_DEDUP_SQL = f"SELECT DISTINCT {LOG_FIELDS} FROM ad_log"


def stream_click_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit clicks that match an impression from the same or the previous day."""
    log = stream_table(spark, data_dir, "ad_log")
    output = scratch_path(spark, "clicks")
    await_queries(feeds.feed_confirmed_clicks(log, output, lag_days=1))
    return feeds.read_feed(spark, output, feeds.CONFIRMED_CLICK)


STREAM_CLICK_MATCH_SQL = f"""
SELECT DISTINCT id, advertiser_id, device_id, log_date FROM {DATED_LOG} c
WHERE view_type = 2 AND id IS NOT NULL AND EXISTS (
    FROM {DATED_LOG} i WHERE i.view_type = 1 AND i.advertiser_id = c.advertiser_id
        AND i.device_id = c.device_id AND c.day - i.day IN (0, 1))
"""


def stream_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per advertiser, device and day with more than three impressions."""
    log = stream_table(spark, data_dir, "ad_log")
    output = scratch_path(spark, "alerts")
    await_queries(feeds.feed_frequency_alerts(log, output, daily_limit=3))
    return feeds.read_feed(spark, output, feeds.ALERT)


STREAM_FREQUENCY_ALERTS_SQL = """
SELECT * FROM (SELECT advertiser_id, device_id, log_date FROM ad_log WHERE view_type = 1)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING count(*) > 3
"""
