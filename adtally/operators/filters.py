"""Row filters and derived columns for the log. None of them triggers a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, size, when

from adtally.functions.dates import to_epoch_day
from adtally.functions.evaluation import evaluate_once
from adtally.functions.measures import is_click, is_impression
from adtally.functions.terminals import (
    TERMINAL_CLASSES,
    TerminalClasses,
    slot_label,
    terminal_slot,
)
from adtally.operators.parsing import field_value, with_fields
from adtally.sources.layouts import LOG


def filter_well_formed(lines: DataFrame, num_fields: int = len(LOG.names)) -> DataFrame:
    """Keep lines with exactly ``num_fields`` fields and add the ``fields`` array."""
    return with_fields(lines).filter(size("fields") == num_fields)


def filter_advertiser_lines(lines: DataFrame, advertiser_id: str) -> DataFrame:
    """Return one advertiser's nine-field log lines unchanged. Numbers and dates are not validated."""
    # Prefilter with a substring search, which discards most lines far more cheaply than splitting.
    candidates = lines.filter(col("raw_line").contains(f"\t{advertiser_id}\t"))
    return (
        filter_well_formed(candidates)
        .filter(field_value(LOG, "advertiser_id") == advertiser_id)
        .drop("fields")
    )


def filter_advertiser_rows(log: DataFrame, advertiser_id: str) -> DataFrame:
    """Keep one advertiser's log rows. Matching is sensitive to case, whitespace and Unicode form."""
    return log.filter(col("advertiser_id") == advertiser_id)


def filter_date_range(log: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows with ``log_date`` between ``start`` and ``end`` inclusive, compared as strings."""
    return log.filter(col("log_date").between(start, end))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return filter_not_null(df, *df.columns)


def drop_null_view_types(log: DataFrame) -> DataFrame:
    """Drop rows with a null view type. Unknown types are kept so that their groups report zeros."""
    return filter_not_null(log, "view_type")


def filter_impressions(log: DataFrame, *required_columns: str) -> DataFrame:
    """Keep impressions with no nulls in ``required_columns``."""
    return filter_not_null(log.filter(is_impression()), *required_columns)


def filter_impressions_and_clicks(log: DataFrame, *required_columns: str) -> DataFrame:
    """Keep impressions and clicks with no nulls in ``required_columns``."""
    return filter_not_null(log.filter(is_impression() | is_click()), *required_columns)


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``log_date`` and add its epoch day as ``day``."""
    return filter_not_null(
        df.withColumn("day", evaluate_once(to_epoch_day("log_date"))), "day"
    )


def with_event_flags(log: DataFrame) -> DataFrame:
    """Add ``pv`` and ``click`` as 0/1 indicators of the row's event type."""
    conditions = {"pv": is_impression(), "click": is_click()}
    return log.withColumns(
        {
            name: when(condition, 1).otherwise(0).cast("bigint")
            for name, condition in conditions.items()
        }
    )


def classify_terminals(
    log: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Add the terminal's ``slot`` and ``terminal_type``. The type is null for unknown terminals."""
    with_slot = log.withColumn("slot", terminal_slot(classes))
    return with_slot.withColumn("terminal_type", slot_label(col("slot"), classes))
