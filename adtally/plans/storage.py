"""Log exports and incrementally updated tables. Each plan reads its result back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.jobs import deliveries, exports, retention
from adtally.plans.settings import WEEK_END, WEEK_START
from adtally.plans.sql_parts import (
    EVENT_COUNTS,
    DATED_LOG,
    LOG_FIELDS,
    SLOT,
    TERMINAL_TYPE,
    rate,
    parse_date_sql,
)
from adtally.session import scratch_path
from adtally.sources.tables import load_table, table_path


def log_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as daily text files in the raw format that the report jobs read."""
    output_path = scratch_path(spark, "log-text")
    exports.export_log_text(spark, table_path(data_dir, "ad_log"), output_path)
    return exports.read_log_text_export(spark, output_path)


LOG_TEXT_EXPORT_SQL = f"""
SELECT file_date, concat_ws(chr(9), {LOG_FIELDS}) AS raw_line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ad_log)
WHERE NOT regexp_matches(concat({LOG_FIELDS}), '[\\t\\r\\n]')
"""


def log_split_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by terminal type and return a summary of each partition."""
    output_path = scratch_path(spark, "log-by-terminal")
    return exports.split_log_by_terminal(
        spark, table_path(data_dir, "ad_log"), output_path
    )


LOG_SPLIT_BY_TERMINAL_SQL = f"""
SELECT {SLOT} AS slot, terminal_id, {TERMINAL_TYPE} AS terminal_type, count(*) AS row_count, {EVENT_COUNTS}
FROM ad_log GROUP BY ALL
"""


def advertiser_week_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report week's log rows, partitioned by advertiser."""
    log_path = table_path(data_dir, "ad_log")
    output_path = scratch_path(spark, "advertiser-week")
    exports.export_by_advertiser(
        spark, log_path, output_path, start=WEEK_START, end=WEEK_END
    )
    return exports.read_advertiser_export(spark, output_path)


ADVERTISER_WEEK_EXPORT_SQL = f"""
SELECT {LOG_FIELDS} FROM ad_log
WHERE advertiser_id IS NOT NULL AND log_date BETWEEN '{WEEK_START}' AND '{WEEK_END}'
"""


def log_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest row per event ID as of the report week's end, then upsert later deliveries."""
    target_path = scratch_path(spark, "events")
    initial_df, incremental_df = _split_log_at_week_end(spark, data_dir)
    deliveries.upsert_events(initial_df, target_path)
    return deliveries.upsert_events(incremental_df, target_path)


LOG_EVENT_UPSERT_SQL = """
SELECT *, min(file_date) OVER (PARTITION BY id) AS first_file_date FROM ad_log WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY file_date DESC, advertiser_id DESC, duration DESC, ad_position DESC,
    area_id DESC, terminal_id DESC, view_type DESC, device_id DESC, log_date DESC) = 1
"""


def advertiser_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily advertiser report as of the report week's end, then update it incrementally."""
    target_path = scratch_path(spark, "advertiser-report")
    initial_df, incremental_df = _split_log_at_week_end(spark, data_dir)
    deliveries.update_advertiser_report(initial_df, target_path)
    return deliveries.update_advertiser_report(incremental_df, target_path)


ADVERTISER_METRICS_INCREMENTAL_SQL = f"""
SELECT advertiser_id, log_date, {EVENT_COUNTS}, {rate()} AS click_rate, max(file_date) AS last_file_date
FROM ad_log WHERE view_type IS NOT NULL GROUP BY advertiser_id, log_date
"""


def area_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish area metrics from on-time rows, then backfill the report week to include late arrivals."""
    log_df = load_table(spark, data_dir, "ad_log")
    target_path = scratch_path(spark, "area-metrics")
    deliveries.publish_area_metrics(log_df, target_path)
    log_path = table_path(data_dir, "ad_log")
    return deliveries.backfill_from_stored_log(
        spark, log_path, target_path, start=WEEK_START, end=WEEK_END
    )


AREA_METRICS_BACKFILL_SQL = f"""
SELECT log_date, area_id, {EVENT_COUNTS}, log_date BETWEEN '{WEEK_START}' AND '{WEEK_END}' AS restated
FROM {DATED_LOG} WHERE view_type IS NOT NULL AND (restated OR file_date = log_date) GROUP BY ALL
"""


def log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in two batches, each time archiving days before the report week, and return totals."""
    retained_log = retention.RetainedLog(spark, scratch_path(spark, "retained-log"))
    archive_path = scratch_path(spark, "archive")
    for batch_df in _split_log_at_week_end(spark, data_dir):
        retained_log.add(batch_df)
        retained_log.archive(archive_path, cutoff=WEEK_START)
    return retained_log.totals(archive_path)


LOG_ARCHIVE_JOB_SQL = f"""
SELECT log_date, advertiser_id, area_id,
    {parse_date_sql('log_date')} IS NOT NULL AND log_date < '{WEEK_START}' AS archived,
    count(*) AS row_count, {EVENT_COUNTS}
FROM ad_log GROUP BY ALL
"""


def _split_log_at_week_end(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log_df = load_table(spark, data_dir, "ad_log")
    return log_df.filter(col("file_date") <= WEEK_END), log_df.filter(
        col("file_date") > WEEK_END
    )
