"""Text reports on the log: the advertiser extract and the daily, period and terminal reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, substring_index

from adtally.analytics.advertisers import compute_advertiser_totals
from adtally.functions.terminals import TERMINAL_CLASSES, TerminalClasses
from adtally.operators.filters import filter_advertiser_lines, classify_terminals
from adtally.operators.metrics import merge_metrics, with_click_rate, fill_missing_slots
from adtally.operators.ordering import order_by_key, order_by_pv
from adtally.operators.parsing import parse_lines
from adtally.sinks.publish import publishing
from adtally.sinks.rejects import counting
from adtally.sinks.text import write_partitioned_tsv, write_lines, write_tsv
from adtally.sources.layouts import (
    DAILY_REPORT,
    LOG,
    MISSING_NAME,
    TERMINAL_LOG,
    TERMINAL_REPORT,
)
from adtally.sources.tables import read_log_days
from adtally.sources.text import Paths, read_lines, read_tsv, resolve_visible_paths

PARTIALS_DIR = "_partials"
PARTIAL_KEYS = ("folder", "file_name", "log_date")


def extract_advertiser(
    spark: SparkSession,
    source: Paths,
    output: str,
    advertiser: str,
    *,
    replace: bool = False,
) -> None:
    """Copy one advertiser's log lines, unchanged. Lines without nine fields are dropped."""
    with publishing(spark, output, source, replace) as staging_path:
        write_lines(
            filter_advertiser_lines(read_lines(spark, source), advertiser), staging_path
        )


def report_days(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Report impressions, clicks and click rate per day, in date order.

    Records are grouped by event date, regardless of the source file's delivery date.
    """
    with publishing(spark, output, source, replace) as staging_path:
        parsed_df = parse_lines(read_lines(spark, source), LOG)
        with counting(parsed_df, ["log_date"], staging_path, strict) as daily_counts_df:
            write_tsv(
                order_by_key(with_click_rate(daily_counts_df), ["log_date"]),
                staging_path,
            )


def report_days_from_partials(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the daily report by merging per-file partial aggregates.

    The partial aggregates are saved in ``<output>/_partials``. They record each file's contribution
    and can be merged across runs without rereading the logs. Returns the report with each day's
    ``partial_count``.
    """
    with publishing(spark, output, source, replace) as staging_path:
        parsed_df = parse_lines(read_lines(spark, source), LOG)
        with counting(parsed_df, PARTIAL_KEYS, staging_path, strict) as partials_df:
            report_df = merge_metrics(partials_df, ["log_date"])
            write_tsv(
                order_by_key(report_df.select(*DAILY_REPORT.names), ["log_date"]),
                staging_path,
            )
            partials_df.write.parquet(f"{staging_path}/{PARTIALS_DIR}")
    return report_df


def read_partials(spark: SparkSession, output: str) -> DataFrame:
    """Read a daily report's partial aggregates; ``output`` may be a glob matching several runs."""
    return spark.read.parquet(
        *resolve_visible_paths(spark, f"{output}/{PARTIALS_DIR}/*.parquet")
    )


def rank_days(
    spark: SparkSession, source: Paths, output: str, *, replace: bool = False
) -> None:
    """Sort a daily report by impressions, descending. A malformed report line fails the job."""
    with publishing(spark, output, source, replace) as staging_path:
        write_tsv(order_by_pv(read_tsv(spark, source, DAILY_REPORT)), staging_path)


def report_period(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    start: str,
    end: str,
    replace: bool = False,
) -> None:
    """Report per-advertiser totals for a date range, reading only those days from the log table."""
    with publishing(spark, output, log, replace) as staging_path:
        totals_df = compute_advertiser_totals(read_log_days(spark, log, start, end))
        write_tsv(order_by_key(totals_df, ["advertiser_id"]), staging_path)


def report_terminals(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    classes: TerminalClasses = TERMINAL_CLASSES,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Report impressions and clicks per terminal class, with one file per ``slot=<n>`` partition.

    Fields after the view type are optional. Unknown terminals are labelled ``null``.
    """
    with publishing(spark, output, source, replace) as staging_path:
        parsed_df = classify_terminals(
            parse_lines(read_lines(spark, source), TERMINAL_LOG), classes
        )
        with counting(parsed_df, ["slot"], staging_path, strict) as slot_counts_df:
            write_partitioned_tsv(
                fill_missing_slots(slot_counts_df, classes),
                staging_path,
                "slot",
                MISSING_NAME,
            )


def read_terminal_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`report_terminals`, including the ``slot`` partition column."""
    return read_tsv(spark, output, TERMINAL_REPORT, keep=["folder"]).select(
        substring_index("folder", "slot=", -1).cast("int").alias("slot"),
        nullif("terminal_type", lit(MISSING_NAME)).alias("terminal_type"),
        "pv",
        "click",
    )
