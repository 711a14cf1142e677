"""Jobs that export stored data: the log as raw text, or partitioned by terminal class or advertiser."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, sha2, when

from adtally.functions.fields import contains_delimiter, join_fields
from adtally.functions.measures import event_counts
from adtally.functions.terminals import (
    TERMINAL_CLASSES,
    TerminalClasses,
    slot_label,
    terminal_slot,
)
from adtally.operators.filters import filter_not_null
from adtally.sinks.parquet import (
    publish_table,
    write_low_cardinality_partitions,
    write_partitioned,
)
from adtally.sinks.publish import publishing
from adtally.sinks.rejects import write_rejected
from adtally.sinks.text import append_partitioned_lines
from adtally.sinks.versioned import VersionedTable
from adtally.sources.layouts import LOG
from adtally.sources.tables import SCHEMAS, read_log_days, read_stored
from adtally.sources.text import read_partitioned_text


def export_log_text(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    null_as: str = "",
    replace: bool = False,
) -> None:
    """Export the stored log as raw nine-field lines, partitioned by ``file_date``.

    Rows with a tab or line break in any field cannot be serialized and go to ``_rejected``.
    """
    with publishing(spark, output, log, replace) as staging_path:
        events = read_stored(spark, log, "ad_log")
        has_delimiter = contains_delimiter(LOG.names)
        lines = events.filter(~has_delimiter).withColumn(
            "raw_line", join_fields(LOG.names, null_as)
        )
        append_partitioned_lines(lines, staging_path, ["file_date"])
        write_rejected(events.filter(has_delimiter), staging_path)


def read_log_text_export(spark: SparkSession, output: str) -> DataFrame:
    """Read each exported ``raw_line`` with its ``file_date`` partition value."""
    return read_partitioned_text(spark, output, "file_date")


def split_log_by_terminal(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    classes: TerminalClasses = TERMINAL_CLASSES,
    replace: bool = False,
) -> DataFrame:
    """Write every log row, unchanged, to the ``slot=<n>`` partition for its terminal class.

    There is no shuffle or sort: each task writes its rows as it reads them. Returns row, impression
    and click counts per slot and terminal id, computed from the written output.
    """
    with publishing(spark, output, log, replace) as staging_path:
        output_df = read_stored(spark, log, "ad_log").withColumn(
            "slot", terminal_slot(classes)
        )
        write_low_cardinality_partitions(
            output_df, staging_path, "slot", len(classes) + 1
        )
    exported = spark.read.schema(f"{SCHEMAS['ad_log']}, slot int").parquet(output)
    return exported.groupBy("slot", "terminal_id").agg(
        slot_label(col("slot"), classes).alias("terminal_type"),
        count("*").alias("row_count"),
        *event_counts(),
    )


def export_by_advertiser(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    start: str,
    end: str,
    replace: bool = False,
) -> None:
    """Export log rows in a date range as Parquet, partitioned by advertiser.

    Rows are repartitioned first, so that a small advertiser gets one file and a large one gets many.
    """
    with publishing(spark, output, log, replace) as staging_path:
        events = filter_not_null(read_log_days(spark, log, start, end), "advertiser_id")
        output_df = events.select(
            *LOG.names,
            advertiser_partition_value(col("advertiser_id")).alias("advertiser"),
        )
        write_partitioned(output_df, staging_path, "advertiser")


def read_advertiser_export(
    spark: SparkSession, output: str, advertiser_id: str | None = None
) -> DataFrame:
    """Read the exported rows, optionally limited to one advertiser's partition."""
    events = spark.read.schema(f"{LOG.ddl}, advertiser string").parquet(output)
    if advertiser_id is not None:
        events = events.filter(
            col("advertiser") == advertiser_partition_value(lit(advertiser_id))
        )
    return events.select(*LOG.names)


def export_current_rows(
    spark: SparkSession, table: str, output: str, *, replace: bool = False
) -> None:
    """Export the current snapshot of a versioned table as plain Parquet."""
    publish_table(VersionedTable(spark, table).read(), output, table, replace)


def advertiser_partition_value(advertiser_id: Column) -> Column:
    """Return a partition value that is unique to the advertiser on any file system.

    Ids of 1 to 64 lowercase letters and digits are used as is. Other ids may be empty, too long, or
    differ only in case or Unicode normalization, so their SHA-256 digest is used instead.
    """
    digest = concat(lit("sha256-"), sha2(advertiser_id, 256))
    return when(advertiser_id.rlike(r"\A[a-z0-9]{1,64}\z"), advertiser_id).otherwise(
        digest
    )
