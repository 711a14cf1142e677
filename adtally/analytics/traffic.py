"""Reports on the network's traffic by day, device and area."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    getbit,
    lag,
    lit,
    row_number,
    when,
)

from adtally.functions.measures import click_rate, event_counts, sum_columns
from adtally.functions.terminals import TERMINAL_CLASSES, slot_bit, slot_label
from adtally.operators.areas import attach_area_names, deduplicate_traffic
from adtally.operators.filters import (
    filter_date_range,
    classify_terminals,
    filter_valid_dates,
    with_event_flags,
    filter_not_null,
    drop_null_view_types,
)
from adtally.operators.grouping import sum_by, estimate_num_partitions
from adtally.operators.joins import with_group_aggregates
from adtally.operators.metrics import count_events, daily_metrics, merge_metrics
from adtally.operators.ordering import order_by_pv, order_by_pv_click, with_row_number
from adtally.session import materialize


def rank_days(log: DataFrame, start: str, end: str) -> DataFrame:
    """Return daily impressions, clicks and click rate for a date range, ranked by impressions descending."""
    return with_row_number(
        order_by_pv(daily_metrics(filter_date_range(log, start, end)))
    )


def enrich_events(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Return events with a non-null view type, adding ``pv``, ``click``, terminal class and area name."""
    events = classify_terminals(with_event_flags(drop_null_view_types(log))).select(
        "id",
        "advertiser_id",
        "log_date",
        "area_id",
        "terminal_id",
        "slot",
        "terminal_type",
        "pv",
        "click",
    )
    return attach_area_names(events, entries)


def build_dashboard_cube(log: DataFrame) -> DataFrame:
    """Build a cube of event counts, click rate and exact user counts by day, advertiser and terminal type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for day, 2 for advertiser and 1 for
    terminal type.

    A plain cube with a distinct count would shuffle every event eight times with all its measures.
    Instead, one scan pre-aggregates the log per device. Terminal types are encoded as a bitmask,
    which halves the grouping sets, and additive measures are aggregated separately on far fewer
    rows. The counts are repartitioned by device before being exploded into subtotal levels, so the
    exploded rows are never shuffled.

    The log is counted first to choose the partition count, so materialize it if it is expensive to
    compute.
    """
    dimensions = ["log_date", "advertiser_id"]
    num_partitions = estimate_num_partitions(log)

    def group_with_subtotals(df: DataFrame, extra_key: str) -> GroupedData:
        # Native grouping sets would lose the existing partitioning and trigger another shuffle.
        exploded = df.withColumn("level", explode(lit([0, 2, 4, 6])))
        masked_dimensions = {
            name: when(col("level").bitwiseAND(rollup_bit) == 0, col(name))
            for name, rollup_bit in zip(dimensions, (4, 2), strict=True)
        }
        return exploded.withColumns(masked_dimensions).groupBy(
            "level", *dimensions, extra_key
        )

    with_slots = log.withColumn("slots", slot_bit())
    device_counts = materialize(
        count_events(with_slots, [*dimensions, "device_id", "slots"], num_partitions)
    )
    totals = device_counts.groupBy(*dimensions, "slots").agg(
        *sum_columns("pv", "click")
    )
    event_subtotals = group_with_subtotals(totals, "slots").agg(
        *sum_columns("pv", "click")
    )
    user_subtotals = (
        group_with_subtotals(
            filter_not_null(device_counts, "device_id").repartition(
                num_partitions, "device_id"
            ),
            "device_id",
        )
        .agg(bit_or("slots").alias("slots"))
        .groupBy("level", *dimensions, "slots")
        .agg(count("*").alias("user_count"))
    )

    # The null slot is the subtotal over all terminal types.
    slot = col("slot")
    cube = (
        event_subtotals.unionByName(user_subtotals, allowMissingColumns=True)
        .fillna(0)
        .withColumn("slot", explode(lit([None, *range(len(TERMINAL_CLASSES) + 1)])))
        .filter(slot.isNull() | (getbit("slots", slot) == 1))
        .groupBy("level", *dimensions, slot)
        .agg(*sum_columns("pv", "click", "user_count"))
    )
    return cube.select(
        (col("level") + slot.isNull().cast("int")).alias("rolled_up"),
        *dimensions,
        slot_label(slot).alias("terminal_type"),
        "pv",
        "click",
        click_rate().alias("click_rate"),
        "user_count",
    )


def build_area_rollup(traffic: DataFrame) -> DataFrame:
    """Roll up daily metrics to one row per area, recomputing the click rate from the totals."""
    totals = merge_metrics(deduplicate_traffic(traffic), ["area_id"])
    day_count = col("partial_count").alias("day_count")
    return totals.select("area_id", day_count, "pv", "click", "click_rate")


def get_top_advertisers_by_area(
    log: DataFrame, entries: DataFrame, leaders: int = 3
) -> DataFrame:
    """Return each area's top ``leaders`` advertisers by impressions, with their share of the area total."""
    keys = ["area_id", "advertiser_id"]
    counts = (
        filter_not_null(log, *keys)
        .groupBy(*keys)
        .agg(*event_counts())
        .filter(col("pv") > 0)
    )
    rank_window = Window.partitionBy("area_id").orderBy(
        desc("pv"), desc("click"), "advertiser_id"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.select(
        "area_id",
        row_number().over(rank_window).alias("ad_rank"),
        "advertiser_id",
        "pv",
        "click",
        (col("pv") / F.sum("pv").over(total_window)).alias("pv_share"),
    )
    return attach_area_names(
        ranked.filter(col("ad_rank") <= leaders), entries, balanced=True
    )


def compute_rank_changes(traffic: DataFrame) -> DataFrame:
    """Compute each area's daily rank and the positions gained since the previous calendar day.

    Areas tied on impressions and clicks share a rank, leaving a gap after it.
    """
    metrics = filter_valid_dates(deduplicate_traffic(traffic))
    numbered = with_row_number(
        order_by_pv_click(metrics, within=["day"]), within=["day"]
    )
    ranked = with_group_aggregates(
        numbered, ["day", "pv", "click"], F.min("row_no").alias("area_rank")
    )
    area_window = Window.partitionBy("area_id").orderBy("day")
    has_previous_day = lag("day").over(area_window) == col("day") - 1
    previous_rank = when(has_previous_day, lag("area_rank").over(area_window))
    return ranked.select(
        "log_date",
        "area_id",
        "pv",
        "click",
        "area_rank",
        previous_rank.alias("previous_rank"),
    ).withColumn("rank_change", col("previous_rank") - col("area_rank"))
