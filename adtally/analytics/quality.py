"""Data quality checks on the log and the area feeds, to be reviewed before relying on a report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lead,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)

from adtally.functions.dates import to_epoch_day, from_epoch_day
from adtally.functions.measures import (
    CLICK,
    IMPRESSION,
    event_counts,
    is_click,
    is_impression,
    sum_columns,
)
from adtally.functions.terminals import TERMINAL_CLASSES, TerminalClasses, terminal_slot
from adtally.operators.areas import tagged_union
from adtally.operators.filters import (
    filter_complete_rows,
    filter_valid_dates,
    filter_not_null,
)
from adtally.operators.grouping import estimate_num_partitions, value_counts
from adtally.operators.joins import join_lookup
from adtally.operators.parsing import line_validation_error, with_fields
from adtally.sources.layouts import (
    EXACT_LOG,
    LOG,
    TERMINAL_LOG,
    TRAFFIC_FLAG,
    USER_FLAG,
)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return invalid raw log lines with their ``problem`` and which report jobs can still use them."""
    field_count = size("fields")
    validation_results = with_fields(lines).select(
        "folder",
        "file_name",
        "raw_line",
        field_count.alias("field_count"),
        line_validation_error(EXACT_LOG).alias("problem"),
        (field_count == len(LOG.names)).alias("extract_ok"),
        line_validation_error(LOG).isNull().alias("daily_ok"),
        line_validation_error(TERMINAL_LOG).isNull().alias("terminal_ok"),
    )
    return filter_not_null(validation_results, "problem")


def arrival_delays(log: DataFrame) -> DataFrame:
    """Count rows per ``file_date`` and arrival delay in days; the delay is null if a date is invalid."""
    counts_by_date = log.groupBy("file_date", "log_date").agg(
        F.count("*").alias("row_count"), *event_counts()
    )
    delay_days = (to_epoch_day("file_date") - to_epoch_day("log_date")).alias(
        "delay_days"
    )
    counts_by_delay = counts_by_date.groupBy("file_date", delay_days).agg(
        *sum_columns("row_count", "pv", "click")
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("file_date"))
    return counts_by_delay.withColumn("row_share", col("row_count") / total_rows)


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per event with its number of ``copies``. Duplicates may differ only in ``file_date``."""
    return log.groupBy(*LOG.names).agg(F.count("*").alias("copies"))


def repeat_inflation(log: DataFrame) -> DataFrame:
    """Count each advertiser's rows, impressions and clicks before and after deduplication."""
    copies = col("copies")
    return (
        deduplicate_events(log)
        .groupBy("advertiser_id")
        .agg(
            F.sum(copies).alias("row_count"),
            F.count("*").alias("event_count"),
            F.sum(when(is_impression(), copies).otherwise(0)).alias("pv"),
            F.sum(when(is_click(), copies).otherwise(0)).alias("click"),
            count_if(is_impression()).alias("unique_pv"),
            count_if(is_click()).alias("unique_click"),
        )
    )


def conflicting_events(log: DataFrame) -> DataFrame:
    """Find event ids whose rows have conflicting values, and list the ``changed_fields``.

    Such rows are corrections or reused ids. Aggregate reports count each version as a separate event,
    while the event table keeps only the latest.
    """
    fields = LOG.names[1:]
    has_conflict = {
        name: ~F.min(name).eqNullSafe(F.max(name))
        | F.count(name).between(1, F.count("*") - 1)
        for name in fields
    }
    # Nearly all ids are unique, so filter those out by id alone before comparing any fields.
    events_with_id = log.filter(col("id") != "")
    duplicate_ids = (
        events_with_id.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    return (
        join_lookup(events_with_id, duplicate_ids, ["id"], "inner")
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            concat_ws(",", *[when(has_conflict[name], name) for name in fields]).alias(
                "changed_fields"
            ),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
        .filter(col("changed_fields") != "")
    )


def unmapped_codes(
    log: DataFrame, entries: DataFrame, classes: TerminalClasses = TERMINAL_CLASSES
) -> DataFrame:
    """Find area ids, terminal ids and view types missing from the reference data, including nulls."""
    # Static code lists are checked up front. Areas are looked up after aggregating to one row per area.
    is_known_code = {
        "area_id": lit(False),
        "terminal_id": terminal_slot(classes) < len(classes),
        "view_type": coalesce(col("view_type").isin(IMPRESSION, CLICK), lit(False)),
    }
    code_structs = [
        struct(
            lit(name).alias("field_name"),
            col(name).cast("string").alias("code"),
            condition.alias("listed"),
        )
        for name, condition in is_known_code.items()
    ]
    code_counts = (
        log.select("file_date", inline(array(*code_structs)))
        .filter(~col("listed"))
        .groupBy("field_name", "code", "file_date")
        .count()
        .groupBy("field_name", "code")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
    )
    mapped_areas = filter_not_null(entries, "area_name").select("area_id").distinct()
    is_mapped_area = (col("field_name") == "area_id") & (col("code") == col("area_id"))
    return code_counts.join(mapped_areas, is_mapped_area, "left_anti")


def profile_columns(log: DataFrame) -> DataFrame:
    """Profile each column per ``file_date``: null, empty and distinct counts, maximum length and mode.

    The log is counted first to size the partitions, so materialize it if it is expensive to compute.
    """
    frequencies = value_counts(
        log, "file_date", LOG.names, estimate_num_partitions(log)
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return frequencies.groupBy("file_date", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def find_feed_gaps_and_conflicts(traffic: DataFrame, audience: DataFrame) -> DataFrame:
    """Find the days on which an area does not have exactly one distinct record in each feed.

    An area is expected on every day from its first to its last date in either feed.
    """
    distinct_records = filter_complete_rows(tagged_union(audience, traffic)).distinct()
    version_counts = filter_valid_dates(
        distinct_records.groupBy("area_id", "log_date").agg(
            count_if(col("flag") == TRAFFIC_FLAG).alias("traffic_versions"),
            count_if(col("flag") == USER_FLAG).alias("user_versions"),
        )
    )
    day = col("day")
    next_reported_day = lead(day).over(Window.partitionBy("area_id").orderBy(day))
    date_spine = version_counts.withColumn(
        "until", coalesce(next_reported_day - 1, day)
    ).withColumn("expected", explode(sequence(day, "until")))
    daily_counts = date_spine.select(
        "area_id",
        from_epoch_day("expected").alias("log_date"),
        *[
            when(col("expected") == day, col(name)).otherwise(0).alias(name)
            for name in ("traffic_versions", "user_versions")
        ],
    )
    return daily_counts.filter(
        (col("traffic_versions") != 1) | (col("user_versions") != 1)
    )
