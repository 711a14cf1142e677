"""Nightly job that builds four reports from one pass over the raw log and reconciles their totals."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from adtally.errors import JobError, TotalsMismatchError
from adtally.operators.filters import filter_advertiser_rows, with_event_flags
from adtally.operators.metrics import (
    DAY_AREA_KEYS,
    area_metrics,
    daily_metrics,
    terminal_report,
)
from adtally.operators.ordering import order_by_key
from adtally.operators.parsing import (
    INVALID_LINE_COLUMNS,
    filter_invalid_lines,
    parse_lines,
    require_valid_lines,
    filter_valid_lines,
)
from adtally.session import materialize
from adtally.sinks.publish import publishing, validate_no_path_overlap
from adtally.sinks.rejects import REJECTED_DIR
from adtally.sinks.text import write_partitioned_tsv, write_lines, write_tsv
from adtally.sources.filesystem import FileSystem
from adtally.sources.layouts import (
    AREA_TRAFFIC,
    DAILY_REPORT,
    EXACT_LOG,
    MISSING_NAME,
    TERMINAL_REPORT,
)
from adtally.sources.text import Paths, to_path_list, read_lines, read_tsv

VALIDATED = "_validated"
SETTINGS = "_settings.json"
COMPLETE = "_COMPLETE"
REPORT_FIELDS = ("advertiser_id", "area_id", "terminal_id", "view_type", "log_date")
RECONCILED = {"daily": DAILY_REPORT, "area": AREA_TRAFFIC, "terminal": TERMINAL_REPORT}


def run_report_suite(
    spark: SparkSession,
    source: Paths,
    output: str,
    advertiser: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the ``extract``, ``daily``, ``area`` and ``terminal`` reports to ``output``.

    The raw log is validated once and checkpointed, and each report is published independently. A rerun
    resumes from the checkpoint and writes only the missing outputs. The ``_COMPLETE`` marker is written
    last, and only if the totals read back from the daily, area and terminal reports match.

    Returns:
        One row per ``report`` with its ``line_count``, ``pv`` and ``click``.
    """
    fs = FileSystem(spark)
    validate_no_path_overlap(fs, output, source)

    def publish_if_missing(name: str, write: Callable[[str], None]) -> None:
        if not fs.exists(f"{output}/{name}"):
            with publishing(spark, f"{output}/{name}") as staging_path:
                write(staging_path)

    input_paths = sorted(map(fs.absolute, to_path_list(source)))
    settings = {"source": input_paths, "advertiser": advertiser, "strict": strict}
    parsed_df = _parse_for_reports(read_lines(spark, source), advertiser, strict)

    def write_checkpoint(staging_path: str) -> None:
        parsed_df.write.parquet(f"{staging_path}/lines")
        fs.write_note(f"{staging_path}/{SETTINGS}", settings)

    publish_if_missing(VALIDATED, write_checkpoint)
    if fs.read_note(f"{output}/{VALIDATED}/{SETTINGS}") != settings:
        raise JobError(f"{output} holds a run with another input, advertiser or mode")

    checkpoint_df = spark.read.schema(parsed_df.schema).parquet(
        f"{output}/{VALIDATED}/lines"
    )
    valid_df = filter_valid_lines(checkpoint_df)
    publish_if_missing(
        REJECTED_DIR,
        filter_invalid_lines(checkpoint_df).hint("rebalance").write.parquet,
    )
    publish_if_missing(
        "extract",
        lambda path: write_lines(filter_advertiser_rows(valid_df, advertiser), path),
    )
    publish_if_missing(
        "daily",
        lambda path: write_tsv(
            order_by_key(daily_metrics(valid_df), ["log_date"]), path
        ),
    )
    publish_if_missing(
        "area",
        lambda path: write_tsv(
            order_by_key(area_metrics(valid_df), DAY_AREA_KEYS), path
        ),
    )
    publish_if_missing(
        "terminal",
        lambda path: write_partitioned_tsv(
            materialize(terminal_report(valid_df)), path, "slot", MISSING_NAME
        ),
    )

    totals_df = materialize(_read_report_totals(spark, output))
    totals_by_report = {row.report: [row.pv, row.click] for row in totals_df.collect()}
    if any(totals_by_report[name] != totals_by_report["daily"] for name in RECONCILED):
        raise TotalsMismatchError(
            f"the reports' impressions and clicks differ: {totals_by_report}"
        )
    publish_if_missing(COMPLETE, lambda path: fs.write_note(path, totals_by_report))
    return totals_df


def _parse_for_reports(lines: DataFrame, advertiser: str, strict: bool) -> DataFrame:
    parsed_df = parse_lines(lines, EXACT_LOG)
    if strict:
        parsed_df = require_valid_lines(
            parsed_df, [*REPORT_FIELDS, *INVALID_LINE_COLUMNS]
        )
    needs_raw_line = isnotnull("problem") | (col("advertiser_id") == advertiser)
    return parsed_df.select(
        *REPORT_FIELDS,
        *[when(needs_raw_line, col(name)).alias(name) for name in INVALID_LINE_COLUMNS],
    )


def _read_report_totals(spark: SparkSession, output: str) -> DataFrame:
    reports = {
        name: read_tsv(spark, f"{output}/{name}", RECONCILED[name])
        for name in RECONCILED
    }
    reports["extract"] = with_event_flags(
        read_tsv(spark, f"{output}/extract", EXACT_LOG)
    )
    totals = [
        df.agg(
            lit(name).alias("report"),
            count("*").alias("line_count"),
            *[
                coalesce(F.sum(measure), lit(0)).alias(measure)
                for measure in ("pv", "click")
            ],
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, totals)
