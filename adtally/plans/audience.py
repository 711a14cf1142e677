"""Device and audience metrics based on exact counts."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import attribution, devices, fraud, overlap, reach
from adtally.plans.sql_parts import (
    EVENT_COUNTS,
    DATED_LOG,
    SLOT,
    TERMINAL_TYPE,
    rate,
    parse_date_sql,
)
from adtally.sources.tables import load_table


def latest_row_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last delivered record, which holds its most recent area and terminal."""
    return devices.get_latest_device_records(load_table(spark, data_dir, "ad_log"))


LATEST_ROW_PER_DEVICE_SQL = """
SELECT * FROM ad_log WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY file_date DESC, log_date DESC, id DESC, advertiser_id DESC,
    duration DESC, ad_position DESC, area_id DESC, terminal_id DESC, view_type DESC) = 1
"""


def device_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by impressions, then clicks, adding the maximum clicks per impression count."""
    return devices.rank_devices(load_table(spark, data_dir, "ad_log"))


DEVICE_SECONDARY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY pv DESC, click DESC, device_id) AS row_no, *,
    max(click) OVER (PARTITION BY pv) AS top_click
FROM (SELECT device_id, {EVENT_COUNTS} FROM ad_log
      WHERE device_id IS NOT NULL AND view_type IS NOT NULL GROUP BY ALL)
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for device cohorts defined by first active day."""
    return devices.cohort_retention(load_table(spark, data_dir, "ad_log"))


DEVICE_RETENTION_SQL = f"""
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY device_id) AS cohort,
        min(log_date) OVER (PARTITION BY device_id) AS cohort_date
    FROM {DATED_LOG} WHERE device_id IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT device_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_date, (day - cohort)::INTEGER AS day_offset,
    count(DISTINCT device_id) AS active_devices, cohort_size, active_devices / cohort_size AS retention
FROM active JOIN sizes USING (cohort) GROUP BY cohort_date, day_offset, cohort_size
"""


def device_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's history into streaks of consecutive active days (gaps and islands)."""
    return devices.activity_spells(load_table(spark, data_dir, "ad_log"))


DEVICE_ACTIVITY_SPELLS_SQL = f"""
WITH events AS (SELECT * FROM {DATED_LOG} WHERE device_id IS NOT NULL),
starts AS (SELECT device_id, day FROM events EXCEPT SELECT device_id, day + 1 FROM events)
SELECT e.device_id, min(log_date) AS start_date, max(log_date) AS end_date,
    count(DISTINCT log_date)::INTEGER AS day_count, {EVENT_COUNTS}
FROM events e ASOF JOIN starts s ON e.device_id = s.device_id AND e.day >= s.day
GROUP BY e.device_id, s.day
"""


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reached devices and clicking devices per advertiser and impression frequency."""
    return reach.frequency_distribution(load_table(spark, data_dir, "ad_log"))


CONTACT_COUNTS_SQL = f"""
SELECT advertiser_id, device_id, {EVENT_COUNTS} FROM ad_log
WHERE advertiser_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL HAVING pv > 0
"""

REACH_FREQUENCY_SQL = f"""
SELECT advertiser_id, pv AS frequency, count(*) AS device_count,
    count(*) FILTER (click > 0) AS clicking_devices,
    sum(count(*)) OVER (PARTITION BY advertiser_id ORDER BY pv DESC)::BIGINT AS devices_at_least
FROM ({CONTACT_COUNTS_SQL}) GROUP BY advertiser_id, pv
"""


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's daily, incremental and cumulative reach."""
    return reach.reach_curve(load_table(spark, data_dir, "ad_log"))


CUMULATIVE_REACH_SQL = f"""
WITH seen AS (
    SELECT *, min(day) OVER (PARTITION BY advertiser_id, device_id) AS first_day FROM {DATED_LOG}
    WHERE view_type = 1 AND advertiser_id IS NOT NULL AND device_id IS NOT NULL)
SELECT advertiser_id, log_date, count(DISTINCT device_id) AS day_reach,
    count(DISTINCT device_id) FILTER (day = first_day) AS new_devices,
    sum(new_devices) OVER (PARTITION BY advertiser_id ORDER BY log_date)::BIGINT AS reach_to_date
FROM seen GROUP BY advertiser_id, log_date
"""


def rolling_area_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and trailing seven-day user counts for each area."""
    return reach.rolling_users(load_table(spark, data_dir, "ad_log"))


ROLLING_AREA_USERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT area_id, device_id, log_date, day FROM {DATED_LOG} WHERE device_id IS NOT NULL)
SELECT d.area_id, d.log_date, count(*) FILTER (v.day = d.day) AS day_users,
    count(DISTINCT v.device_id) AS week_users, day_users / week_users AS stickiness
FROM (SELECT DISTINCT area_id, log_date, day FROM visits) d
JOIN visits v ON v.area_id = d.area_id AND d.day - v.day BETWEEN 0 AND 6
GROUP BY d.area_id, d.log_date
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact audience overlap for each pair of advertisers."""
    return overlap.compute_audience_overlaps(load_table(spark, data_dir, "ad_log"))


AUDIENCE_OVERLAP_SQL = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id) AS reach FROM ({CONTACT_COUNTS_SQL}))
SELECT *, shared_devices / (reach_a + reach_b - shared_devices) AS jaccard
FROM (SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b,
          a.reach AS reach_a, b.reach AS reach_b, count(*) AS shared_devices
      FROM audiences a JOIN audiences b
          ON a.device_id = b.device_id AND a.advertiser_id < b.advertiser_id
      GROUP BY ALL)
"""


def retargeting_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each advertiser's devices with at least three impressions and no clicks."""
    return reach.unresponsive_devices(
        load_table(spark, data_dir, "ad_log"), min_impressions=3
    )


RETARGETING_AUDIENCE_SQL = f"""
SELECT advertiser_id, device_id, count(*) AS pv,
    max(log_date) FILTER ({parse_date_sql('log_date')} IS NOT NULL) AS last_seen
FROM ad_log ANTI JOIN (FROM ad_log WHERE view_type = 2) USING (advertiser_id, device_id)
WHERE view_type = 1 AND advertiser_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY advertiser_id, device_id HAVING pv >= 3
"""


def frequency_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions saved and clicks at risk for daily frequency caps from 1 to 10."""
    return reach.frequency_cap_effects(
        load_table(spark, data_dir, "ad_log"), highest_cap=10
    )


FREQUENCY_CAP_SAVINGS_SQL = """
WITH shown AS (
    SELECT advertiser_id, view_type, row_number() OVER (device_day ORDER BY view_type) AS nth,
        count(*) FILTER (view_type = 2) OVER device_day
            / count(*) FILTER (view_type = 1) OVER device_day AS clicks
    FROM ad_log WHERE view_type IN (1, 2) AND advertiser_id IS NOT NULL
        AND device_id IS NOT NULL AND log_date IS NOT NULL
    WINDOW device_day AS (PARTITION BY advertiser_id, device_id, log_date))
SELECT advertiser_id, cap::INTEGER AS daily_cap, count(*) AS pv,
    count(*) FILTER (nth > cap) AS saved_pv, count(*) FILTER (nth = cap + 1) AS capped_device_days,
    fsum(if(nth > cap, clicks, 0)) AS clicks_at_risk
FROM shown, range(1, 11) caps(cap) WHERE view_type = 1 GROUP BY advertiser_id, cap
"""


def cross_screen_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each advertiser's reach by the combination of terminal types per device."""
    return reach.screen_combinations(load_table(spark, data_dir, "ad_log"))


CROSS_SCREEN_REACH_SQL = f"""
WITH classes AS (
    SELECT advertiser_id, device_id, {SLOT} AS slot,
        coalesce({TERMINAL_TYPE}, 'Unknown') AS screen, count(*) AS pv
    FROM ad_log WHERE view_type = 1 AND advertiser_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL),
devices AS (
    SELECT advertiser_id, string_agg(screen, '+' ORDER BY slot) AS screens, sum(pv) AS pv
    FROM classes GROUP BY advertiser_id, device_id)
SELECT advertiser_id, screens, count(*) AS device_count, sum(pv)::BIGINT AS pv,
    count(*) / sum(count(*)) OVER (PARTITION BY advertiser_id) AS reach_share
FROM devices GROUP BY advertiser_id, screens
"""


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest impression for its advertiser and device within seven days."""
    return attribution.attributed_clicks(
        load_table(spark, data_dir, "ad_log"), max_lag_days=7
    )


CLICK_ATTRIBUTION_SQL = f"""
WITH clicks AS (SELECT *, row_number() OVER () AS copy FROM {DATED_LOG} WHERE view_type = 2)
SELECT c.id AS click_id, c.advertiser_id, c.device_id, c.log_date AS click_date,
    i.id AS impression_id, i.log_date AS impression_date, i.ad_position AS impression_position,
    (c.day - i.day)::INTEGER AS lag_days
FROM clicks c LEFT JOIN (FROM {DATED_LOG} WHERE view_type = 1) i
    ON i.advertiser_id = c.advertiser_id AND i.device_id = c.device_id
    AND i.day <= c.day AND i.day >= c.day - 7
QUALIFY row_number() OVER (PARTITION BY c.copy ORDER BY i.day DESC, i.id DESC, i.ad_position DESC) = 1
"""


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit clicks per advertiser and position using linear attribution with a seven-day lookback."""
    return attribution.shared_click_credit(
        load_table(spark, data_dir, "ad_log"), max_lag_days=7
    )


CONTACT_EVENTS_SQL = f"""
SELECT *, row_number() OVER () AS copy FROM {DATED_LOG}
WHERE view_type IN (1, 2) AND advertiser_id IS NOT NULL AND device_id IS NOT NULL
"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH events AS ({CONTACT_EVENTS_SQL}),
credits AS (
    SELECT advertiser_id, i.ad_position, 1 / count(*) OVER (PARTITION BY c.copy) AS credit
    FROM events c JOIN events i USING (advertiser_id, device_id)
    WHERE c.view_type = 2 AND i.view_type = 1 AND c.day - i.day BETWEEN 0 AND 7)
SELECT advertiser_id, ad_position, {EVENT_COUNTS}, coalesce(fsum(credit), 0) AS credited_click
FROM (FROM events UNION ALL BY NAME FROM credits) GROUP BY ALL
"""


def ad_wear_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ad fatigue as each advertiser's click rate by a device's prior impression count."""
    return attribution.wear_out(load_table(spark, data_dir, "ad_log"))


AD_WEAR_OUT_SQL = f"""
WITH events AS (
    SELECT *, count(*) FILTER (view_type = 1) OVER (
        PARTITION BY advertiser_id, device_id ORDER BY day
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM ({CONTACT_EVENTS_SQL}))
SELECT advertiser_id, floor(2 ** floor(log2(earlier + 0.5)))::BIGINT AS seen_before,
    count(DISTINCT (device_id, day)) AS device_days, {EVENT_COUNTS}, {rate()} AS click_rate
FROM events GROUP BY advertiser_id, seen_before
"""


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices with click bursts into suspected fraud rings linked by shared targets."""
    return fraud.burst_rings(load_table(spark, data_dir, "ad_log"), burst_size=5)


CLICK_RINGS_SQL = """
WITH RECURSIVE bursts AS (
    SELECT *, count(*) AS clicks
    FROM (SELECT device_id, advertiser_id, area_id, log_date FROM ad_log WHERE view_type = 2)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING clicks >= 5),
links AS (
    SELECT DISTINCT a.device_id AS one, b.device_id AS other
    FROM bursts a JOIN bursts b USING (advertiser_id, area_id, log_date)),
reach(device_id, reached) AS (
    FROM links UNION SELECT device_id, other FROM reach JOIN links ON one = reached)
SELECT device_id, min(reached) AS ring_id, count(*) AS ring_size, burst_clicks
FROM reach JOIN (SELECT device_id, sum(clicks)::BIGINT AS burst_clicks FROM bursts GROUP BY ALL)
    USING (device_id)
GROUP BY ALL
"""
