"""Aggregate impression, click and user counts.

Every metric uses map-side partial aggregation, so a high-volume day, area or device shuffles no
more rows than a low-volume one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    when,
)

from adtally.functions.measures import click_rate, event_counts, sum_columns
from adtally.functions.terminals import (
    TERMINAL_CLASSES,
    TerminalClasses,
    slot_label,
    terminal_slot,
)
from adtally.operators.filters import with_event_flags, drop_null_view_types
from adtally.operators.grouping import sum_by

DAY_AREA_KEYS = ("log_date", "area_id")
# Sorting is fastest with a high-cardinality leading column, so device_id comes first.
DEVICE_ADVERTISER_KEYS = ("device_id", "advertiser_id")


def count_events(
    log: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Count ``pv`` and ``click`` per group, ignoring rows with a null view type.

    For high-cardinality keys, pass ``num_partitions`` to control how the groups are distributed; see
    :mod:`adtally.operators.grouping`.
    """
    events = drop_null_view_types(log)
    if num_partitions is None:
        return events.groupBy(*keys).agg(*event_counts())
    return sum_by(with_event_flags(events), keys, ["pv", "click"], num_partitions)


def with_click_rate(counts: DataFrame) -> DataFrame:
    """Add ``click_rate`` to a DataFrame with ``pv`` and ``click`` columns."""
    return counts.withColumn("click_rate", click_rate())


def daily_metrics(log: DataFrame) -> DataFrame:
    """Compute impressions, clicks and click rate per ``log_date``."""
    return with_click_rate(count_events(log, ["log_date"]))


def merge_metrics(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts per group and recompute the click rate; rates are never averaged.

    ``partial_count`` is the number of partial results merged into each row.
    """
    totals = partials.groupBy(*keys).agg(
        *sum_columns("pv", "click"), count("*").alias("partial_count")
    )
    return with_click_rate(totals).select(
        *keys, "pv", "click", "click_rate", "partial_count"
    )


def terminal_report(
    log: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Count impressions and clicks for every terminal class and for unknown terminals."""
    with_slot = log.withColumn("slot", terminal_slot(classes))
    return fill_missing_slots(count_events(with_slot, ["slot"]), classes)


def fill_missing_slots(
    counts: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Label counts per ``slot`` with their ``terminal_type``; a missing slot gets ``''`` and zeros."""
    slot = col("slot")
    all_slots = counts.sparkSession.range(0, len(classes) + 1, 1, 1).select(
        col("id").cast("int")
    )
    label = when(isnotnull("pv"), slot_label(slot, classes)).otherwise("")
    # Safe to broadcast: counts has at most one row per slot.
    report = all_slots.toDF("slot").join(broadcast(counts), "slot", "left")
    return report.select(slot, label.alias("terminal_type"), "pv", "click").fillna(0)


def area_metrics(log: DataFrame) -> DataFrame:
    """Count impressions and clicks per day and area."""
    return count_events(log, DAY_AREA_KEYS)


def area_users(log: DataFrame) -> DataFrame:
    """Count distinct devices per day and area, across all view types."""
    return log.groupBy(*DAY_AREA_KEYS).agg(
        count_distinct("device_id").alias("user_count")
    )


def area_totals(log: DataFrame) -> DataFrame:
    """Compute :func:`area_metrics` and :func:`area_users` together in one scan, without a join."""
    user_count = count_distinct("device_id").alias("user_count")
    return log.groupBy(*DAY_AREA_KEYS).agg(*event_counts(), user_count)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values (nulls lowest).

    The remaining columns break ties from left to right, so the result is independent of input order.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("greatest")
    )
    return latest.select(*keys, "greatest.*").select(*df.columns)
