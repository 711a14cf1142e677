"""Area reports built from the ad log, the traffic and audience feeds, and the area lookup."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import geography, traffic
from adtally.jobs import area_reports
from adtally.operators import areas
from adtally.operators.metrics import DAY_AREA_KEYS
from adtally.operators.ordering import with_row_number
from adtally.plans.sql_parts import (
    AREA_NAMES,
    EVENT_COUNTS,
    DAILY_AUDIENCE,
    DAILY_TRAFFIC,
    DATED_LOG,
    merge_per_area_sql,
    rate,
    with_day_sql,
)
from adtally.session import scratch_path
from adtally.sources.lookup import load_lookup
from adtally.sources.tables import load_area_feeds, load_table, table_path


def area_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and clicks per day and area, and write them as the merge's traffic input."""
    output_path = scratch_path(spark, "area-traffic")
    return area_reports.write_area_traffic(
        spark, table_path(data_dir, "ad_log"), output_path
    )


AREA_DAILY_METRICS_SQL = f"""
SELECT log_date, area_id, {EVENT_COUNTS} FROM ad_log WHERE view_type IS NOT NULL GROUP BY ALL
"""


def area_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per day and area, and write the counts as the merge's user input."""
    output_path = scratch_path(spark, "area-users")
    return area_reports.write_area_users(
        spark, table_path(data_dir, "ad_log"), output_path
    )


AREA_DAILY_USERS_SQL = """
SELECT log_date, area_id, count(DISTINCT device_id) AS user_count FROM ad_log GROUP BY ALL
"""


def area_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup by area ID and write it, storing rejected lines separately."""
    output_path = scratch_path(spark, "area-lookup")
    area_reports.store_area_lookup(
        spark, table_path(data_dir, "area_info"), output_path
    )
    return spark.read.parquet(output_path)


AREA_LOOKUP_LOAD_SQL = """
SELECT area_id, arg_max(area_name, line_no) AS area_name, count(*) AS line_count
FROM area_info WHERE area_id IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL
"""


def area_merge_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the traffic and audience feeds on day and area."""
    return areas.merge_area_reports(*load_area_feeds(spark, data_dir), on=DAY_AREA_KEYS)


AREA_MERGE_BY_DAY_SQL = f"""
SELECT log_date, area_id, coalesce(pv, 0) AS pv, coalesce(click, 0) AS click,
    coalesce(user_count, 0) AS user_count
FROM {DAILY_TRAFFIC} FULL JOIN {DAILY_AUDIENCE} USING (log_date, area_id)
"""


def area_report_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily area report by inner joining traffic, user counts and area names."""
    merged_df = areas.merge_area_reports(
        *load_area_feeds(spark, data_dir), on=DAY_AREA_KEYS, how="inner"
    )
    return areas.attach_area_names(
        merged_df, load_lookup(spark, data_dir), "inner", balanced=True
    )


AREA_REPORT_INNER_SQL = f"""
SELECT log_date, area_id, area_name, pv, click, user_count
FROM {DAILY_TRAFFIC} JOIN {DAILY_AUDIENCE} USING (log_date, area_id) JOIN {AREA_NAMES} USING (area_id)
"""


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each area's latest feed metrics to its name and rank them, without intermediate files."""
    ranked_df = areas.rank_areas(
        *load_area_feeds(spark, data_dir), load_lookup(spark, data_dir)
    )
    return with_row_number(ranked_df)


NAMED_AREA_REPORT_SQL = f"""
SELECT log_date, area_name, pv, click, user_count
FROM ({merge_per_area_sql('area_traffic', 'area_audience')}) LEFT JOIN {AREA_NAMES} USING (area_id)
"""

AREA_RANKING_SQL = f"""
SELECT row_number() OVER (
    ORDER BY pv DESC, click DESC, log_date, area_name NULLS FIRST, user_count) AS row_no, *
FROM ({NAMED_AREA_REPORT_SQL})
"""


def area_ranking_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily area rankings from the log and lookup, and write them as text partitioned by day."""
    log_path = table_path(data_dir, "ad_log")
    lookup_path = table_path(data_dir, "area_info")
    return area_reports.rank_areas_by_day(
        spark, log_path, lookup_path, scratch_path(spark, "area-ranking")
    )


NAMED_AREA_TOTALS_SQL = f"""
SELECT log_date, area_id, area_name, {EVENT_COUNTS}, count(DISTINCT device_id) AS user_count
FROM ad_log LEFT JOIN {AREA_NAMES} USING (area_id)
WHERE log_date IS NOT NULL AND area_id IS NOT NULL GROUP BY ALL
"""

AREA_RANKING_CHAIN_SQL = f"""
SELECT log_date, row_number() OVER (
        PARTITION BY log_date ORDER BY pv DESC, click DESC, area_name NULLS FIRST, user_count
    ) AS row_no, area_name, pv, click, user_count
FROM ({NAMED_AREA_TOTALS_SQL})
"""


def area_bucketed_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report with area names to three sorted buckets, keyed on impression count."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("area_traffic", "area_audience", "area_info")
    ]
    output_path = scratch_path(spark, "area-buckets")
    return area_reports.sort_areas_into_buckets(
        spark, *input_paths, output_path, buckets=3
    )


AREA_BUCKETED_SORT_SQL = f"""
SELECT ((pv % 3 + 3) % 3)::INTEGER AS bucket, row_number() OVER (
        PARTITION BY bucket ORDER BY pv DESC, click DESC, log_date, area_name NULLS FIRST, user_count
    ) AS row_no, log_date, area_name, pv, click, user_count
FROM ({AREA_MERGE_BY_DAY_SQL}) LEFT JOIN {AREA_NAMES} USING (area_id)
"""


def merge_area_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the traffic feed's daily metrics to totals per area."""
    return traffic.build_area_rollup(load_table(spark, data_dir, "area_traffic"))


MERGE_AREA_PARTIALS_SQL = f"""
SELECT *, {rate()} AS click_rate
FROM (SELECT area_id, count(*) AS day_count, sum(pv)::BIGINT AS pv, sum(click)::BIGINT AS click
      FROM {DAILY_TRAFFIC} GROUP BY ALL)
"""


def top_advertisers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three advertisers in each area, with their impression share."""
    log_df = load_table(spark, data_dir, "ad_log")
    return traffic.get_top_advertisers_by_area(
        log_df, load_lookup(spark, data_dir), leaders=3
    )


TOP_ADVERTISERS_PER_AREA_SQL = f"""
WITH pairs AS (
    SELECT area_id, advertiser_id, {EVENT_COUNTS} FROM ad_log
    WHERE area_id IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY ALL HAVING pv > 0)
SELECT area_id, area_name,
    row_number() OVER (PARTITION BY area_id ORDER BY pv DESC, click DESC, advertiser_id)::INTEGER
        AS ad_rank,
    advertiser_id, pv, click, pv / sum(pv) OVER (PARTITION BY area_id) AS pv_share
FROM pairs LEFT JOIN {AREA_NAMES} USING (area_id) QUALIFY ad_rank <= 3
"""


def area_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's daily rank in the traffic feed and its day-over-day change."""
    return traffic.compute_rank_changes(load_table(spark, data_dir, "area_traffic"))


AREA_RANK_MOVEMENT_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY pv DESC, click DESC) AS area_rank
    FROM {with_day_sql(DAILY_TRAFFIC)})
SELECT r.log_date, r.area_id, r.pv, r.click, r.area_rank, p.area_rank AS previous_rank,
    p.area_rank - r.area_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.area_id = r.area_id AND p.day = r.day - 1
"""


def area_device_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device transitions between areas from one active day to the next."""
    return geography.device_flows(load_table(spark, data_dir, "ad_log"))


AREA_DEVICE_FLOWS_SQL = f"""
WITH main_areas AS (
    SELECT device_id, day, area_id FROM {DATED_LOG}
    WHERE area_id IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id, day, area_id
    QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY count(*) DESC, area_id) = 1),
steps AS (
    SELECT device_id, lag(area_id) OVER (PARTITION BY device_id ORDER BY day) AS from_area,
        area_id AS to_area
    FROM main_areas)
SELECT from_area, to_area, count(*) AS move_count, count(DISTINCT device_id) AS device_count
FROM steps WHERE from_area <> to_area GROUP BY ALL
"""


def area_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into markets by audience overlap, for regional targeting and experiments."""
    return geography.markets(load_table(spark, data_dir, "ad_log"))


AREA_MARKETS_SQL = """
WITH RECURSIVE visits AS (
    SELECT device_id, area_id,
        row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, area_id) AS place
    FROM ad_log WHERE area_id IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id, area_id),
partners AS (
    SELECT a.area_id, b.area_id AS partner_id
    FROM visits a JOIN visits b ON a.device_id = b.device_id AND a.place + b.place = 3
    GROUP BY a.area_id, b.area_id
    QUALIFY row_number() OVER (PARTITION BY a.area_id ORDER BY count(*) DESC, b.area_id) = 1),
links(one, other) AS (FROM partners UNION SELECT partner_id, area_id FROM partners),
reach(area_id, reached) AS (
    SELECT area_id, area_id FROM visits
    UNION SELECT area_id, other FROM reach JOIN links ON one = reached)
SELECT *, count(*) OVER (PARTITION BY market_id) AS market_size
FROM (SELECT area_id, partner_id, min(reached) AS market_id
      FROM reach LEFT JOIN partners USING (area_id) GROUP BY ALL)
"""
