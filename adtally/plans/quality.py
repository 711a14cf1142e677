"""Data quality audits for the raw log lines, the ad log table and the area feeds."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import quality
from adtally.plans.sql_parts import (
    AREA_NAMES,
    EVENT_COUNTS,
    LOG_FIELDS,
    PARSED_LOG_LINES,
    SLOT,
    parse_date_sql,
    with_day_sql,
)
from adtally.sources.lookup import load_lookup
from adtally.sources.tables import load_area_feeds, load_table


def log_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed log lines with their error type and the report jobs that can still use them."""
    return quality.find_malformed_lines(load_table(spark, data_dir, "ad_log_lines"))


LOG_LINE_VALIDATION_SQL = f"""
SELECT folder, file_name, raw_line, field_count,
    CASE WHEN replace(raw_line, chr(9), '') = '' THEN 'blank' WHEN field_count < 9 THEN 'short'
        WHEN NOT sound THEN 'bad_view_type' WHEN field_count > 9 THEN 'extra_fields' END AS problem,
    field_count = 9 AS extract_ok, field_count >= 9 AND sound AS daily_ok,
    field_count >= 7 AND sound AS terminal_ok
FROM {PARSED_LOG_LINES} WHERE problem IS NOT NULL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per file date, to help decide when a daily report is final."""
    return quality.arrival_delays(load_table(spark, data_dir, "ad_log"))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY file_date) AS row_share
FROM (SELECT file_date, ({parse_date_sql('file_date')} - {parse_date_sql('log_date')})::INTEGER AS delay_days,
          count(*) AS row_count, {EVENT_COUNTS}
      FROM ad_log GROUP BY ALL)
"""


def repeated_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each advertiser's impressions and clicks."""
    return quality.repeat_inflation(load_table(spark, data_dir, "ad_log"))


REPEATED_EVENT_IMPACT_SQL = f"""
SELECT advertiser_id, count(*) AS row_count, count(*) FILTER (is_first) AS event_count, {EVENT_COUNTS},
    count(*) FILTER (is_first AND view_type = 1) AS unique_pv,
    count(*) FILTER (is_first AND view_type = 2) AS unique_click
FROM (SELECT *, row_number() OVER (PARTITION BY {LOG_FIELDS}) = 1 AS is_first FROM ad_log)
GROUP BY ALL
"""


def event_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting records and list the fields that differ."""
    return quality.conflicting_events(load_table(spark, data_dir, "ad_log"))


EVENT_CONFLICT_AUDIT_SQL = f"""
WITH changes AS (
    SELECT id, field FROM (SELECT COLUMNS(*)::VARCHAR FROM ad_log)
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, file_date))))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
SELECT id, count(*) AS row_count, changed_fields, min(file_date) AS first_file_date,
    max(file_date) AS last_file_date
FROM ad_log JOIN (
    SELECT id, string_agg(field, ',' ORDER BY instr('{LOG_FIELDS}', field)) AS changed_fields
    FROM changes GROUP BY id) USING (id)
WHERE id <> '' GROUP BY ALL
"""


def unmapped_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area IDs, terminal IDs and view types in the log that are missing from the reference data."""
    log_df = load_table(spark, data_dir, "ad_log")
    return quality.unmapped_codes(log_df, load_lookup(spark, data_dir))


UNMAPPED_CODE_AUDIT_SQL = f"""
WITH unknown(field_name, code, file_date) AS (
    SELECT 'area_id', area_id, file_date FROM ad_log ANTI JOIN {AREA_NAMES} USING (area_id)
    UNION ALL SELECT 'terminal_id', terminal_id, file_date FROM ad_log WHERE {SLOT} = 3
    UNION ALL SELECT 'view_type', view_type::VARCHAR, file_date FROM ad_log
        WHERE view_type IS NULL OR view_type NOT IN (1, 2))
SELECT field_name, code, count(*) AS row_count, min(file_date) AS first_file_date,
    max(file_date) AS last_file_date
FROM unknown GROUP BY ALL
"""


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per file date to catch missing or constant values early."""
    return quality.profile_columns(load_table(spark, data_dir, "ad_log"))


LOG_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY file_date, column_name, value) AS frequency
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ad_log)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({LOG_FIELDS})))
SELECT file_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells GROUP BY ALL
"""


def area_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and areas with missing or conflicting records in either feed."""
    return quality.find_feed_gaps_and_conflicts(*load_area_feeds(spark, data_dir))


AREA_FEED_AUDIT_SQL = f"""
WITH traffic AS (
    SELECT area_id, day, count(DISTINCT (pv, click)) AS versions FROM {with_day_sql('area_traffic')}
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
users AS (
    SELECT area_id, day, count(DISTINCT user_count) AS versions FROM {with_day_sql('area_audience')}
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
expected AS (
    SELECT area_id, min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS day
    FROM (FROM traffic UNION ALL FROM users) GROUP BY area_id)
SELECT area_id, strftime(day, '%Y%m%d') AS log_date,
    coalesce(traffic.versions, 0) AS traffic_versions, coalesce(users.versions, 0) AS user_versions
FROM expected LEFT JOIN traffic USING (area_id, day) LEFT JOIN users USING (area_id, day)
WHERE traffic_versions <> 1 OR user_versions <> 1
"""
