"""Build the area report: merge traffic with user counts, join area names and rank the areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from adtally.operators.filters import filter_complete_rows, filter_not_null
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import DAY_AREA_KEYS, get_latest_per_key
from adtally.operators.ordering import bucketed_sort, order_by_pv_click, with_top_click
from adtally.session import materialize
from adtally.sources.layouts import (
    AREA_TRAFFIC,
    AREA_USERS,
    NAMED_REPORT,
    TRAFFIC_FLAG,
    USER_FLAG,
    WIDE_RANKING,
)

AREA_KEYS = ("area_id",)


def deduplicate_traffic(traffic: DataFrame) -> DataFrame:
    """Drop rows with nulls, then keep the row with the highest ``(pv, click)`` per day and area."""
    return get_latest_per_key(
        filter_complete_rows(traffic), DAY_AREA_KEYS, ["pv", "click"]
    )


def tagged_union(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Union both feeds into one schema. ``flag`` identifies the source feed; missing measures are 0."""
    zero = lit(0).cast("bigint")
    tagged_traffic = metrics.select(*AREA_TRAFFIC.names).withColumns(
        {"user_count": zero, "flag": lit(TRAFFIC_FLAG)}
    )
    tagged_users = users.select(*AREA_USERS.names).withColumns(
        {"pv": zero, "click": zero, "flag": lit(USER_FLAG)}
    )
    return tagged_traffic.unionByName(tagged_users)


def merge_tagged(
    tagged: DataFrame, on: Sequence[str] = AREA_KEYS, how: str = "full"
) -> DataFrame:
    """Merge tagged feed rows into one report row per key.

    Rows with the same key are deduplicated, not summed: each feed keeps its maximum row by date,
    then by its measures. When merging on area alone, the report date comes from the user feed.

    Uses a single aggregation instead of a join, so it shuffles once, pre-aggregates hot keys before
    the shuffle, and runs unchanged on a stream.

    Args:
        tagged: The output of :func:`tagged_union`.
        on: ``area_id``, or ``log_date`` and ``area_id`` to keep every day.
        how: ``full`` fills missing measures with 0 and a missing date with ``''``. ``inner`` keeps
            only the keys present in both feeds.
    """
    if how not in ("full", "inner"):
        raise ValueError(f"an area merge is 'full' or 'inner', not {how!r}")
    date_columns = [] if "log_date" in on else ["log_date"]
    flag = col("flag")
    merged = tagged.groupBy(*on).agg(
        F.max(when(flag == TRAFFIC_FLAG, struct(*date_columns, "pv", "click"))).alias(
            "traffic"
        ),
        F.max(when(flag == USER_FLAG, struct(*date_columns, "user_count"))).alias(
            "users"
        ),
    )
    if how == "inner":
        merged = filter_not_null(merged, "traffic", "users")
    return merged.select(
        (
            coalesce("users.log_date", lit("")).alias("log_date")
            if date_columns
            else "log_date"
        ),
        "area_id",
        coalesce("traffic.pv", lit(0)).alias("pv"),
        coalesce("traffic.click", lit(0)).alias("click"),
        coalesce("users.user_count", lit(0)).alias("user_count"),
    )


def merge_area_reports(
    metrics: DataFrame,
    users: DataFrame,
    on: Sequence[str] = AREA_KEYS,
    how: str = "full",
) -> DataFrame:
    """Merge two separate feeds with :func:`merge_tagged`, ignoring rows that contain nulls."""
    return merge_tagged(filter_complete_rows(tagged_union(users, metrics)), on, how)


def build_area_name_lookup(entries: DataFrame) -> DataFrame:
    """Return one ``area_name`` per ``area_id``, taken from the id's last valid lookup line.

    ``line_count`` is the number of valid lines for the id.
    """
    return (
        filter_not_null(entries, "area_id", "area_name")
        .groupBy("area_id")
        .agg(
            max_by("area_name", "place").alias("area_name"),
            count("*").alias("line_count"),
        )
    )


def attach_area_names(
    df: DataFrame, entries: DataFrame, how: str = "left", *, balanced: bool = False
) -> DataFrame:
    """Add ``area_name`` after ``area_id``. Duplicate lookup entries never cause join fan-out.

    ``left`` gives unmatched areas a null name; ``inner`` drops their rows. Set ``balanced`` if
    ``df`` is already aggregated and therefore not skewed by area.
    """
    area_names = build_area_name_lookup(entries).select("area_id", "area_name")
    columns = list(df.columns)
    columns.insert(columns.index("area_id") + 1, "area_name")
    return join_lookup(df, area_names, ["area_id"], how, balanced=balanced).select(
        *columns
    )


def sort_named_report(
    report: DataFrame, wide: bool = False, num_buckets: int | None = None
) -> DataFrame:
    """Sort a named area report by impressions, then clicks, per ``bucket`` if ``num_buckets`` is set.

    The ``wide`` layout has seven columns: the maximum click count among areas with equal impressions
    replaces ``click``, and the row's own impressions and clicks are appended at the end.
    """
    df = materialize(report.select(*NAMED_REPORT.names))
    layout = WIDE_RANKING if wide else NAMED_REPORT
    if wide:
        df = with_top_click(df).withColumn("key_pv", col("pv"))
    if num_buckets is None:
        return order_by_pv_click(df).select(*layout.names)
    return bucketed_sort(df, num_buckets).select("bucket", *layout.names)


def rank_areas(
    metrics: DataFrame, users: DataFrame, entries: DataFrame, wide: bool = False
) -> DataFrame:
    """Merge both feeds per area, join area names and sort, without intermediate text files."""
    named_report = attach_area_names(
        merge_area_reports(metrics, users), entries, balanced=True
    )
    return sort_named_report(named_report, wide)
