"""DuckDB SQL fragments shared by the plans' reference queries."""

LOG_FIELDS = "id, advertiser_id, duration, ad_position, area_id, terminal_id, view_type, device_id, log_date"

EVENT_COUNTS = (
    "count(*) FILTER (view_type = 1) AS pv, count(*) FILTER (view_type = 2) AS click"
)

SLOT = """CASE WHEN terminal_id IN ('1.1', '1.2', '2.1', '2.2', '4.1') THEN 0
    WHEN terminal_id = '3.1' THEN 1 WHEN terminal_id IN ('5.1', '6.1') THEN 2 ELSE 3 END"""

TERMINAL_TYPE = f"['Mobile', 'PC', 'WeChat'][{SLOT} + 1]"

AREA_NAMES = """(
    SELECT area_id, area_name FROM area_info WHERE area_id IS NOT NULL AND area_name IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY area_id))"""


def rate(click: str = "click", pv: str = "pv") -> str:
    """Build SQL for clicks per impression as a 32-bit float, or 0 if either count is 0."""
    return f"(CASE WHEN {pv} = 0 OR {click} = 0 THEN 0 ELSE {click}::FLOAT / {pv}::FLOAT END)::FLOAT"


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a ``yyyyMMdd`` column as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y%m%d')::DATE END"""


def with_day_sql(table: str) -> str:
    """Build a subquery that parses ``log_date`` into ``day`` and drops rows without a valid date."""
    return f"(SELECT *, {parse_date_sql('log_date')} AS day FROM {table} WHERE day IS NOT NULL)"


def split_line_sql(separator: str = "chr(9)") -> str:
    """Build SQL that splits ``raw_line`` into a list of fields, dropping trailing empty fields."""
    return f"""CASE WHEN raw_line <> '' AND rtrim(raw_line, {separator}) = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim(raw_line, {separator}), {separator}) END"""


def split_table_sql(table: str) -> str:
    """Build a subquery that splits each line into the list ``f``, skipping hidden and in-progress files."""
    return f"(SELECT *, {split_line_sql()} AS f FROM {table} WHERE file_name[1] NOT IN ('_', '.'))"


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts optionally signed ASCII digits to ``sql_type``, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def top_row_per_key_sql(table: str, partition_by: str, order_by: str) -> str:
    """Build a subquery that drops rows containing nulls, then keeps the top-ranked row per key."""
    return f"""(
        SELECT * FROM {table} WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"""


def slot_totals_sql(events_table: str) -> str:
    """Build a query that counts events for all four terminal slots, labelling empty slots ``''``."""
    return f"""
    SELECT slot, if(count(view_type) = 0, '', label) AS terminal_type, {EVENT_COUNTS}
    FROM (VALUES (0, 'Mobile'), (1, 'PC'), (2, 'WeChat'), (3, NULL)) slots(slot, label)
    LEFT JOIN (SELECT {SLOT} AS slot, view_type FROM {events_table}) USING (slot) GROUP BY slot, label
    """


def merge_per_area_sql(traffic_table: str, users_table: str) -> str:
    """Build a full outer join of each area's latest traffic and user rows, breaking ties by highest counts."""
    return f"""
    SELECT coalesce(u.log_date, '') AS log_date, area_id, coalesce(t.pv, 0) AS pv,
        coalesce(t.click, 0) AS click, coalesce(u.user_count, 0) AS user_count
    FROM {top_row_per_key_sql(traffic_table, 'area_id', 'log_date DESC, pv DESC, click DESC')} t
    FULL JOIN {top_row_per_key_sql(users_table, 'area_id', 'log_date DESC, user_count DESC')} u USING (area_id)
    """


DATED_LOG = with_day_sql("ad_log")

PARSED_LOG_LINES = f"""(
    SELECT folder, file_name, raw_line, len(f)::INTEGER AS field_count, f[1] AS id,
        f[2] AS advertiser_id, f[3] AS duration, f[4] AS ad_position, f[5] AS area_id,
        f[6] AS terminal_id, {parse_integer_sql('f[7]', 'INTEGER')} AS view_type, f[8] AS device_id,
        f[9] AS log_date, coalesce(f[7] = '' OR view_type IS NOT NULL, false) AS sound
    FROM {split_table_sql('ad_log_lines')})"""

DAILY_TRAFFIC = top_row_per_key_sql(
    "area_traffic", "log_date, area_id", "pv DESC, click DESC"
)
DAILY_AUDIENCE = top_row_per_key_sql(
    "area_audience", "log_date, area_id", "user_count DESC"
)
