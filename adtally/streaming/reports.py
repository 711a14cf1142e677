"""Incrementally updated streaming reports. Read them with ``outputs.read_report``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import date_partition_value, to_epoch_day
from adtally.functions.fields import TAB
from adtally.functions.measures import (
    event_counts,
    is_click,
    is_impression,
    sum_columns,
)
from adtally.operators.areas import attach_area_names, merge_area_reports
from adtally.operators.filters import (
    classify_terminals,
    filter_not_null,
    drop_null_view_types,
)
from adtally.operators.metrics import DAY_AREA_KEYS, daily_metrics
from adtally.operators.parsing import (
    filter_invalid_lines,
    parse_lines,
    filter_valid_lines,
)
from adtally.operators.words import word_count
from adtally.sinks.rejects import REJECTED_DIR
from adtally.sinks.versioned import PARTITION_COLUMN, MergeRule, VersionedTable
from adtally.sources.layouts import LOG
from adtally.streaming.outputs import (
    start_parquet_sink,
    start_layered_report_upsert,
    start_report_upsert,
    start_report_merge,
)
from adtally.streaming.runtime import is_new_group, with_arrival_time

LATE = "late"


def keep_daily_report(
    lines: DataFrame, output: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain daily impressions, clicks and click rate. Invalid lines are written to ``_rejected``."""
    parsed_lines = parse_lines(lines, LOG)
    return [
        start_report_upsert(
            daily_metrics(filter_valid_lines(parsed_lines)),
            output,
            ["log_date"],
            lit("all"),
            every,
        ),
        start_parquet_sink(
            filter_invalid_lines(parsed_lines), output, REJECTED_DIR, every
        ),
    ]


def keep_terminal_report(
    log: DataFrame, output: str, *, grace_days: int = 2, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain daily totals per terminal type, with an allowed lateness of ``grace_days``.

    Later rows are counted only in ``late_rows`` and copied to the ``late`` directory. Lateness is
    ``file_date`` minus ``log_date`` and uses no watermark, so a replay produces the same report.
    """
    delay_days = to_epoch_day("file_date") - to_epoch_day("log_date")
    events = filter_not_null(
        drop_null_view_types(log).withColumn("is_late", delay_days > grace_days),
        "is_late",
    )
    is_late = col("is_late")
    totals = (
        classify_terminals(events)
        .groupBy("log_date", "slot", "terminal_type")
        .agg(
            count_if(~is_late & is_impression()).alias("pv"),
            count_if(~is_late & is_click()).alias("click"),
            count_if(is_late).alias("late_rows"),
        )
    )
    return [
        start_report_upsert(totals, output, ["log_date", "slot"], lit("all"), every),
        start_parquet_sink(
            events.filter(is_late).select(*log.columns), output, LATE, every
        ),
    ]


def keep_area_report(
    log: DataFrame, entries: DataFrame, output: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the report per day and area, with area names and exact distinct user counts.

    Streaming does not support distinct aggregations, and a set of devices per area would be unbounded.
    Instead, each event updates two small state entries: the totals for its day and area, and a marker
    for its device in that group. Each new marker increments the stored user count.
    """
    # The state entry with a null device holds the totals.
    null_device = lit(None).cast("string")
    updates = (
        with_arrival_time(filter_not_null(log, *DAY_AREA_KEYS))
        .withColumn("marked", explode(array_distinct(array(null_device, "device_id"))))
        .groupBy(*DAY_AREA_KEYS, "marked")
        .agg(*event_counts(), is_new_group())
        .filter(isnull("marked") | col("is_new"))
        .select(
            *DAY_AREA_KEYS,
            "pv",
            "click",
            isnotnull("marked").cast("bigint").alias("user_count"),
            date_partition_value("log_date").alias(PARTITION_COLUMN),
        )
    )

    def merge_area_metrics(
        table: VersionedTable, changes: DataFrame, partitions: list[str]
    ) -> DataFrame:
        # Totals are cumulative and include every device, so the maximum is the latest value.
        report = (
            table.read_parts(changes.schema, partitions)
            .unionByName(changes)
            .groupBy(*DAY_AREA_KEYS, PARTITION_COLUMN)
            .agg(
                F.max("pv").alias("pv"),
                F.max("click").alias("click"),
                *sum_columns("user_count"),
            )
        )
        return attach_area_names(report, entries, balanced=True)

    return [start_report_merge(updates, output, merge_area_metrics, every)]


def keep_area_merge(
    traffic: DataFrame, audience: DataFrame, output: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Merge both area feeds by day and area, upserting a row as soon as its key appears in either."""
    merged_feeds = merge_area_reports(traffic, audience, on=DAY_AREA_KEYS)
    return [
        start_report_upsert(
            merged_feeds, output, DAY_AREA_KEYS, date_partition_value("log_date"), every
        )
    ]


def keep_word_counts(
    lines: DataFrame, output: str, *, separator: str = TAB, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain a running count per word. Each micro-batch writes only the words it contains."""
    # Counts increase monotonically, so a word's highest count is its latest.
    rule = MergeRule(keys=["word"], precedence=["n"])
    return [
        start_layered_report_upsert(
            word_count(lines, separator=separator), output, rule, every
        )
    ]
