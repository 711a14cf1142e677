"""Streaming feeds that append each qualifying row exactly once to ``<output>/rows``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.functions.dates import date_partition_value, from_epoch_day
from adtally.functions.measures import is_click, is_impression
from adtally.operators.filters import (
    filter_advertiser_lines,
    filter_valid_dates,
    filter_not_null,
    filter_impressions,
)
from adtally.operators.joins import join_lookup
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS
from adtally.session import cached
from adtally.sinks.publish import publishing
from adtally.sinks.text import append_partitioned_lines
from adtally.sinks.versioned import PARTITION_COLUMN, collect_partition_names
from adtally.sources.filesystem import FileSystem
from adtally.sources.layouts import LOG, Layout
from adtally.sources.text import read_partitioned_text
from adtally.streaming.outputs import (
    ROWS,
    append_batch,
    append_new_rows,
    checkpoint_path,
    for_each_update,
    read_batch_partitions,
    read_batches,
)
from adtally.streaming.runtime import (
    deduplicate_stream,
    is_new_group,
    with_arrival_time,
)

ALERT = Layout.of("advertiser_id string, device_id string, log_date string")
CONFIRMED_CLICK = Layout.of(f"id string, {ALERT.ddl}")


def feed_advertiser(
    lines: DataFrame, output: str, advertiser: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Write one advertiser's raw log lines as text, partitioned by batch and source file name."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{output}/{ROWS}/batch={batch_id}"
        with cached(batch_df):
            if not (
                FileSystem(batch_df.sparkSession).exists(path) or batch_df.isEmpty()
            ):
                with publishing(batch_df.sparkSession, path) as staging_path:
                    append_partitioned_lines(batch_df, staging_path, ["file_name"])

    advertiser_lines = filter_advertiser_lines(lines, advertiser).select(
        "raw_line", "file_name"
    )
    return [
        for_each_update(
            advertiser_lines, write_batch, checkpoint_path(output, ROWS), every
        )
    ]


def read_advertiser_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written by :func:`feed_advertiser`, with their source file names."""
    return read_partitioned_text(spark, f"{output}/{ROWS}", "file_name", within="batch")


def feed_distinct_events(
    log: DataFrame, output: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Emit the first occurrence of each event and drop duplicates, however late they arrive."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{output}/{ROWS}", batch_id)

    events = deduplicate_stream(log.select(*LOG.names))
    return [for_each_update(events, write_batch, checkpoint_path(output, ROWS), every)]


def feed_frequency_alerts(
    log: DataFrame, output: str, *, daily_limit: int = 3, every: str | None = None
) -> list[StreamingQuery]:
    """Emit one alert per advertiser, device and day as soon as impressions exceed ``daily_limit``."""
    over_limit = (
        filter_impressions(log, *ALERT.names)
        .groupBy(*ALERT.names)
        .count()
        .filter(col("count") > daily_limit)
        .select(*ALERT.names, date_partition_value("log_date").alias(PARTITION_COLUMN))
    )

    def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(log.sparkSession, batch_df, f"{output}/{ROWS}", batch_id)

    return [
        for_each_update(
            over_limit, write_new_alerts, checkpoint_path(output, ROWS), every
        )
    ]


def feed_confirmed_clicks(
    log: DataFrame, output: str, *, lag_days: int = 1, every: str | None = None
) -> list[StreamingQuery]:
    """Emit each click once it matches an impression for the same device and advertiser.

    The impression may be dated up to ``lag_days`` before the click, and may arrive after it.

    The state holds two flags per device, advertiser and day: whether the day has an impression, and
    whether it falls in a click's lookback window. The clicks themselves are stored as files, and each
    micro-batch joins them with its updated days that have both flags set. This avoids the skew of a
    stream-stream join, which would send all clicks and impressions of a hot device to one task.
    """
    spark = log.sparkSession
    clicks_path = f"{output}/_state/clicks"

    def write_confirmed_clicks(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_clicks = filter_not_null(batch_df, "id").withColumn(
                PARTITION_COLUMN, from_epoch_day("day")
            )
            append_batch(new_clicks, clicks_path, batch_id)
            click_day = explode(sequence("day", col("day") + lag_days)).alias("day")
            eligible_click_keys = batch_df.filter(isnull("id")).select(
                *DEVICE_ADVERTISER_KEYS, click_day
            )
            partitions = collect_partition_names(
                eligible_click_keys.withColumn(PARTITION_COLUMN, from_epoch_day("day"))
            )
            clicks = read_batch_partitions(
                spark, clicks_path, new_clicks.schema, partitions
            )
            confirmed_clicks = (
                join_lookup(
                    clicks,
                    eligible_click_keys.distinct(),
                    eligible_click_keys.columns,
                    "inner",
                )
                .withColumn("log_date", col(PARTITION_COLUMN))
                .select(*CONFIRMED_CLICK.names, PARTITION_COLUMN)
            )
            append_new_rows(spark, confirmed_clicks, f"{output}/{ROWS}", batch_id)

    updates = _new_clicks_and_shown_days(log, lag_days)
    return [
        for_each_update(
            updates, write_confirmed_clicks, checkpoint_path(output, ROWS), every
        )
    ]


def read_feed(spark: SparkSession, output: str, layout: Layout) -> DataFrame:
    """Read the events (``LOG``), alerts (``ALERT``) or clicks (``CONFIRMED_CLICK``) emitted so far."""
    return read_batches(spark, f"{output}/{ROWS}", StructType.fromDDL(layout.ddl)).drop(
        "batch"
    )


def _new_clicks_and_shown_days(log: DataFrame, lag_days: int) -> DataFrame:
    """Return each batch's new clicks, plus impression days (null ``id``) in a click's lookback window."""
    events = filter_valid_dates(filter_not_null(log, *DEVICE_ADVERTISER_KEYS)).filter(
        is_impression() | (is_click() & isnotnull("id"))
    )

    def build_state_key(days_back: int, click_id: Column | None = None) -> Column:
        day = col("day") - days_back
        return struct(day.alias("day"), lit(click_id).cast("string").alias("id"))

    lookback_keys = [build_state_key(days_back) for days_back in range(lag_days + 1)]
    state_keys = when(
        is_click(), array(build_state_key(0, col("id")), *lookback_keys)
    ).otherwise(array(build_state_key(0)))
    has_impression_and_click = bool_or(is_impression()) & bool_or(is_click())
    return (
        with_arrival_time(
            events.select(*DEVICE_ADVERTISER_KEYS, "view_type", inline(state_keys))
        )
        .groupBy(*DEVICE_ADVERTISER_KEYS, "day", "id")
        .agg(has_impression_and_click.alias("matches"), is_new_group())
        .filter(when(isnull("id"), col("matches")).otherwise(col("is_new")))
        .select("id", *DEVICE_ADVERTISER_KEYS, "day")
    )
