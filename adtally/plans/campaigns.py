"""Campaign planning and response analysis."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import planning, response
from adtally.plans.settings import NEXT_WEEK_END, WEEK_START
from adtally.plans.sql_parts import EVENT_COUNTS, DATED_LOG, rate
from adtally.sources.tables import load_table


def reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select placements that together reach 80% of each advertiser's audience."""
    return planning.greedy_reach_plan(
        load_table(spark, data_dir, "ad_log"), target_percent=80
    )


def time_to_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first click per advertiser (Kaplan-Meier), censoring devices with no click yet."""
    return response.first_click_curve(
        load_table(spark, data_dir, "ad_log"), NEXT_WEEK_END
    )


TIME_TO_FIRST_CLICK_SQL = f"""
WITH events AS (
    SELECT *, min(day) FILTER (view_type = 1) OVER (PARTITION BY advertiser_id, device_id) AS seen
    FROM {DATED_LOG}
    WHERE advertiser_id IS NOT NULL AND device_id IS NOT NULL AND log_date <= '{NEXT_WEEK_END}'),
devices AS (
    SELECT advertiser_id, device_id, seen, min(day) FILTER (view_type = 2 AND day >= seen) AS first_click
    FROM events WHERE seen IS NOT NULL GROUP BY ALL),
endings AS (
    SELECT advertiser_id, count(first_click) AS clicked, count(*) AS ended,
        (coalesce(first_click, strptime('{NEXT_WEEK_END}', '%Y%m%d')::DATE) - seen)::INTEGER AS day_offset
    FROM devices GROUP BY ALL),
risks AS (
    SELECT *, (sum(ended) OVER (PARTITION BY advertiser_id ORDER BY day_offset DESC))::BIGINT AS at_risk
    FROM endings)
SELECT advertiser_id, day_offset, at_risk, clicked, ended - clicked AS censored,
    1 - product(1 - clicked / at_risk) OVER (PARTITION BY advertiser_id ORDER BY day_offset) AS clicked_share
FROM risks
"""


def click_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each advertiser's click rate, clustered by device."""
    return response.rate_intervals(load_table(spark, data_dir, "ad_log"), z=1.96)


CLICK_RATE_INTERVALS_SQL = f"""
WITH devices AS (
    SELECT advertiser_id, device_id, {EVENT_COUNTS} FROM ad_log WHERE view_type IN (1, 2) GROUP BY ALL),
totals AS (SELECT advertiser_id, {EVENT_COUNTS} FROM ad_log GROUP BY ALL HAVING pv > 0),
effects AS (
    SELECT advertiser_id, count(*) AS n, t.pv, t.click, if(n = 1 OR t.click = 0, 1,
        greatest(1, n / (n - 1) * sum((d.click - d.pv * t.click / t.pv) ^ 2) / t.click)) AS design_effect
    FROM devices d JOIN totals t USING (advertiser_id) GROUP BY advertiser_id, t.pv, t.click)
SELECT advertiser_id, n AS device_count, pv, click, {rate()} AS click_rate, design_effect,
    (b - sqrt(b * b - 4 * click * click)) / (2 * pv) AS rate_low,
    (b + sqrt(b * b - 4 * click * click)) / (2 * pv) AS rate_high
FROM (SELECT *, 2 * click + 1.96 * 1.96 * design_effect AS b FROM effects)
"""


def click_rate_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each advertiser's week-over-week click rate change into its contributing effects."""
    return response.weekly_rate_changes(
        load_table(spark, data_dir, "ad_log"), WEEK_START
    )


CLICK_RATE_CHANGE_BREAKDOWN_SQL = f"""
WITH placements AS (
    SELECT advertiser_id, date_trunc('week', day - 1)::DATE + 1 AS week, ad_position, duration, {EVENT_COUNTS}
    FROM {DATED_LOG} GROUP BY ALL),
weeks AS (
    SELECT advertiser_id, week, sum(pv) AS shown, sum(click) / shown AS rate,
        sum(if(pv = 0, click, 0)) / shown AS stray
    FROM placements GROUP BY advertiser_id, week HAVING shown > 0),
shares AS (
    SELECT p.*, click / pv AS rate, pv / shown AS share
    FROM placements p JOIN weeks USING (advertiser_id, week) WHERE pv > 0),
own AS (
    SELECT b.advertiser_id, b.week, sum((b.rate - a.rate) * (a.share + b.share) / 2) AS effect
    FROM shares a JOIN shares b ON a.advertiser_id = b.advertiser_id AND a.week + 7 = b.week
        AND a.ad_position IS NOT DISTINCT FROM b.ad_position AND a.duration IS NOT DISTINCT FROM b.duration
    GROUP BY ALL)
SELECT b.advertiser_id, strftime(b.week, '%Y%m%d') AS week_start, a.rate AS previous_rate,
    b.rate AS week_rate, b.rate - a.rate AS rate_change,
    rate_change - coalesce(effect, 0) - (b.stray - a.stray) AS mix_effect,
    coalesce(effect, 0) AS within_effect, b.stray - a.stray AS stray_effect
FROM weeks b LEFT JOIN own USING (advertiser_id, week)
JOIN weeks a ON a.advertiser_id = b.advertiser_id AND a.week + 7 = b.week
"""
