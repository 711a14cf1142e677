"""Incremental table updates from daily deliveries. A delivery is the log rows for one ``file_date``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from adtally.errors import ChangedInputError, MissingInputError
from adtally.functions.dates import date_partition_value, parse_day
from adtally.functions.measures import event_counts, sum_columns
from adtally.operators.filters import (
    filter_date_range,
    filter_valid_dates,
    drop_null_view_types,
)
from adtally.operators.metrics import area_metrics, with_click_rate
from adtally.sinks.rejects import write_rejected
from adtally.sinks.versioned import PARTITION_COLUMN, MergeRule, VersionedTable
from adtally.sources.layouts import LOG
from adtally.sources.tables import read_log_days

LATEST_DELIVERY_MERGE_RULE = MergeRule(
    ["id"], ["file_date", *LOG.names[1:]], smallest=["first_file_date"]
)


def upsert_events(deliveries: DataFrame, table: str) -> DataFrame:
    """Upsert deliveries into a table keyed by event id and return the updated table.

    Keeps the row with the latest ``file_date`` for each id, breaking ties by the greatest values of
    the remaining columns. ``first_file_date`` is the id's earliest delivery date. The upsert is
    idempotent and independent of delivery order and batching. Rows with a null or empty id go to
    ``_rejected`` in the new version's directory.

    A merge writes only the incoming ids without looking up existing rows, so its cost is roughly
    proportional to the size of the deliveries.
    """
    target = VersionedTable(deliveries.sparkSession, table)
    has_id = coalesce(col("id") != "", lit(False))
    first_file_date = col("file_date").alias("first_file_date")
    updates = deliveries.filter(has_id).select(*LOG.names, "file_date", first_file_date)
    with target.merging(updates, LATEST_DELIVERY_MERGE_RULE) as version_path:
        write_rejected(deliveries.filter(~has_id), version_path)
    return target.read()


def update_advertiser_report(deliveries: DataFrame, table: str) -> DataFrame:
    """Add new deliveries to the stored daily advertiser report and return the updated report.

    Late-arriving events are counted under their event date. The event count of each processed
    delivery is stored as table metadata. Replayed deliveries are skipped; if one's event count has
    changed, the call raises ``ChangedInputError`` rather than leave the report incorrect.
    """
    target = VersionedTable(deliveries.sparkSession, table)
    keys = ["advertiser_id", "log_date"]
    events = drop_null_view_types(deliveries)
    processed_counts = target.notes().get("deliveries", {})
    incoming_counts = dict(events.groupBy("file_date").count().collect())
    if changed_dates := sorted(
        day for day, n in incoming_counts.items() if processed_counts.get(day, n) != n
    ):
        raise ChangedInputError(
            f"the deliveries {changed_dates} were counted with other rows; rebuild the report"
        )
    new_dates = sorted(incoming_counts.keys() - processed_counts.keys())
    counts = (
        events.filter(col("file_date").isin(new_dates))
        .groupBy(*keys, "file_date")
        .agg(*event_counts())
    )
    if new_dates or not target.exists():
        increments = counts.withColumnRenamed("file_date", "last_file_date")
        totals = (
            target.read_parts(increments.schema)
            .unionByName(increments)
            .groupBy(*keys)
            .agg(
                *sum_columns("pv", "click"),
                F.max("last_file_date").alias("last_file_date"),
            )
        )
        report = with_click_rate(totals).select(
            *keys,
            "pv",
            "click",
            "click_rate",
            "last_file_date",
            lit("all").alias(PARTITION_COLUMN),
        )
        target.update(report, notes={"deliveries": processed_counts | incoming_counts})
    return target.read()


def publish_area_metrics(log: DataFrame, table: str) -> DataFrame:
    """Store impressions and clicks per day and area, using only rows delivered on their event date.

    Existing day partitions are left unchanged, so this is safe to run after every delivery.
    """
    target = VersionedTable(log.sparkSession, table)
    on_time_events = log.filter(
        (col("file_date") == col("log_date")) & ~col("file_date").isin(target.parts())
    )
    target.update(_aggregate_by_area_day(on_time_events, restated=False))
    return target.read()


def backfill_area_metrics(
    log: DataFrame, table: str, *, start: str, end: str
) -> DataFrame:
    """Recompute the stored area report from ``start`` to ``end``, including late-arriving rows.

    All partitions in the range are replaced atomically and marked ``restated``. Other partitions
    are not rewritten, and the backfill is idempotent.
    """
    target = VersionedTable(log.sparkSession, table)
    if parse_day(start) > parse_day(end):
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    if not target.exists():
        raise MissingInputError(f"there is no report to backfill at {table}")
    restated_metrics = _aggregate_by_area_day(
        filter_date_range(log, start, end), restated=True
    )
    target.update(
        restated_metrics, clear=[day for day in target.parts() if start <= day <= end]
    )
    return target.read()


def backfill_from_stored_log(
    spark: SparkSession, log: str, table: str, *, start: str, end: str
) -> DataFrame:
    """Backfill a date range of the stored area report, reading only those days of the log."""
    return backfill_area_metrics(
        read_log_days(spark, log, start, end), table, start=start, end=end
    )


def _aggregate_by_area_day(log: DataFrame, restated: bool) -> DataFrame:
    metrics = filter_valid_dates(area_metrics(log)).drop("day")
    return metrics.withColumns(
        {"restated": lit(restated), PARTITION_COLUMN: col("log_date")}
    )
