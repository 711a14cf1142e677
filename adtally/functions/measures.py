"""Measures shared by all reports: impressions (``pv``), clicks and click rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

# The log's view_type codes. Events with any other code count as neither impressions nor clicks.
IMPRESSION = 1
CLICK = 2


def is_impression() -> Column:
    """Return whether the row is an impression, or null if ``view_type`` is null."""
    return col("view_type") == IMPRESSION


def is_click() -> Column:
    """Return whether the row is a click, or null if ``view_type`` is null."""
    return col("view_type") == CLICK


def event_counts() -> list[Column]:
    """Return aggregate expressions that count impressions (``pv``) and clicks (``click``) in log rows."""
    return [count_if(is_impression()).alias("pv"), count_if(is_click()).alias("click")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each pre-aggregated column, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def click_rate(click_col: str = "click", pv_col: str = "pv") -> Column:
    """Return clicks per impression as a 32-bit float, or 0 if either count is 0. May exceed 1."""
    both_nonzero = (col(pv_col) != 0) & (col(click_col) != 0)
    return (
        when(both_nonzero, _as_float(click_col) / _as_float(pv_col))
        .otherwise(0.0)
        .cast("float")
    )


def _as_float(column: str) -> Column:
    # Spark divides in double precision and would drop a bare float cast; multiplying preserves it.
    return col(column).cast("float") * lit(1.0).cast("float")
