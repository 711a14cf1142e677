"""Area report jobs: individual steps that exchange text files, and an end-to-end pipeline from the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.dates import date_partition_value
from adtally.operators.areas import (
    AREA_KEYS,
    build_area_name_lookup,
    attach_area_names,
    merge_area_reports,
    merge_tagged,
    sort_named_report,
)
from adtally.operators.filters import filter_not_null
from adtally.operators.metrics import (
    DAY_AREA_KEYS,
    area_metrics,
    area_totals,
    area_users,
)
from adtally.operators.ordering import (
    bucketed_sort,
    number_materialized_rows,
    order_by_key,
    order_by_pv_click,
)
from adtally.session import materialize
from adtally.sinks.publish import publishing
from adtally.sinks.rejects import keeping_greatest, screening, write_rejected
from adtally.sinks.text import write_partitioned_tsv, write_tsv
from adtally.sources.layouts import (
    AREA_REPORT,
    MISSING_NAME,
    NAMED_REPORT,
    USER_FILE_PREFIX,
)
from adtally.sources.lookup import read_lookup
from adtally.sources.tables import read_stored
from adtally.sources.text import Paths, to_path_list, read_tagged_area_feeds, read_tsv

TAGGED_COLUMNS = (*AREA_REPORT.names, "flag")
LOOKUP_COLUMNS = ("area_id", "area_name", "place")


def write_area_traffic(
    spark: SparkSession, log: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Write the traffic feed for the area merge: impressions and clicks per day and area.

    TSV cannot distinguish null from ``''``, so rows with a null date or area go to ``_rejected``,
    as they do for the user-count feed. Returns all rows, including rejected ones.
    """
    with publishing(spark, output, log, replace) as staging_path:
        traffic = materialize(area_metrics(read_stored(spark, log, "ad_log")))
        _write_feed(traffic, staging_path, "part")
    return traffic


def write_area_users(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    prefix: str = USER_FILE_PREFIX,
    replace: bool = False,
) -> DataFrame:
    """Write the user-count feed for the area merge, which identifies it by file name prefix."""
    with publishing(spark, output, log, replace) as staging_path:
        user_counts = materialize(area_users(read_stored(spark, log, "ad_log")))
        _write_feed(user_counts, staging_path, prefix)
    return user_counts


def store_area_feeds(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    prefix: str = USER_FILE_PREFIX,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Load traffic and user-count files into one Parquet table, tagging each row with its source feed."""
    with publishing(spark, output, source, replace) as staging_path:
        parsed = read_tagged_area_feeds(spark, source, prefix)
        with screening(
            parsed, ["file_name", *TAGGED_COLUMNS], staging_path, strict
        ) as tagged:
            tagged.write.parquet(staging_path)


def merge_areas(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    on: Sequence[str] = AREA_KEYS,
    how: str = "full",
    prefix: str = USER_FILE_PREFIX,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Merge traffic and user-count files into one report row per area, sorted by area id.

    See :func:`adtally.operators.areas.merge_tagged` for ``on`` and ``how``.
    """
    with publishing(spark, output, source, replace) as staging_path:
        parsed = read_tagged_area_feeds(spark, source, prefix)
        with keeping_greatest(
            parsed, TAGGED_COLUMNS, [*on, "flag"], staging_path, strict
        ) as tagged:
            write_tsv(order_by_key(merge_tagged(tagged, on, how), on), staging_path)


def store_area_lookup(
    spark: SparkSession,
    lookup: str,
    output: str,
    *,
    member: str | None = None,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Store the area lookup as a deduplicated Parquet table, keeping the last entry for each id."""
    with publishing(spark, output, lookup, replace) as staging_path:
        with screening(
            read_lookup(spark, lookup, member), LOOKUP_COLUMNS, staging_path, strict
        ) as entries:
            build_area_name_lookup(entries).write.parquet(staging_path)


def name_areas(
    spark: SparkSession,
    source: Paths,
    output: str,
    lookup: str,
    *,
    member: str | None = None,
    empty_names: bool = False,
    how: str = "left",
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Replace area ids in a merged report with names, writing ``null`` for unmatched ids.

    A malformed report line always fails the job; ``strict`` applies only to the manually
    maintained lookup.
    """
    with publishing(
        spark, output, [*to_path_list(source), lookup], replace
    ) as staging_path:
        parsed_lookup = read_lookup(spark, lookup, member, empty_names)
        with screening(parsed_lookup, LOOKUP_COLUMNS, staging_path, strict) as entries:
            report = read_tsv(spark, source, AREA_REPORT)
            named_report = attach_area_names(report, entries, how).select(
                *NAMED_REPORT.names
            )
            write_tsv(named_report, staging_path, MISSING_NAME)
    return named_report


def sort_areas(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    wide: bool = True,
    buckets: int | None = None,
    replace: bool = False,
) -> None:
    """Sort a named report by impressions, then clicks, in the wide or the five-column layout.

    With ``buckets``, each ``bucket=<pv mod n>`` partition is sorted independently.
    """
    with publishing(spark, output, source, replace) as staging_path:
        sorted_report = sort_named_report(
            read_tsv(spark, source, NAMED_REPORT), wide, buckets
        )
        if buckets is None:
            write_tsv(sorted_report, staging_path)
        else:
            write_partitioned_tsv(sorted_report, staging_path, "bucket")


def sort_areas_into_buckets(
    spark: SparkSession,
    traffic: str,
    audience: str,
    lookup: str,
    output: str,
    *,
    buckets: int,
    member: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the daily area report with area names as sorted ``bucket=<pv mod n>`` partitions.

    Returns the rows with their ``bucket`` and their ``row_no`` within that bucket.
    """
    with publishing(
        spark, output, [traffic, audience, lookup], replace
    ) as staging_path:
        report = merge_area_reports(
            read_stored(spark, traffic, "area_traffic"),
            read_stored(spark, audience, "area_audience"),
            on=DAY_AREA_KEYS,
        )
        named_report = _build_named_report(report, read_lookup(spark, lookup, member))
        sorted_report = materialize(bucketed_sort(named_report, buckets))
        write_partitioned_tsv(sorted_report, staging_path, "bucket", MISSING_NAME)
    return number_materialized_rows(sorted_report, ["bucket"]).select(
        "bucket", "row_no", *NAMED_REPORT.names
    )


def rank_areas_by_day(
    spark: SparkSession,
    log: str,
    lookup: str,
    output: str,
    *,
    member: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Rank areas per day from the stored log and write them with names to ``day=<yyyyMMdd>`` partitions.

    Each invalid date is ranked separately, but all share the ``day=undated`` partition.
    Returns the rows with their ``row_no`` within each day.
    """
    with publishing(spark, output, [log, lookup], replace) as staging_path:
        report = area_totals(
            filter_not_null(read_stored(spark, log, "ad_log"), *DAY_AREA_KEYS)
        )
        named_report = _build_named_report(report, read_lookup(spark, lookup, member))
        sorted_report = materialize(
            order_by_pv_click(named_report, within=["log_date"])
        )
        output_df = sorted_report.withColumn("day", date_partition_value("log_date"))
        write_partitioned_tsv(output_df, staging_path, "day", MISSING_NAME)
    numbered = number_materialized_rows(sorted_report, ["log_date"])
    return numbered.select(
        "log_date", "row_no", "area_name", "pv", "click", "user_count"
    )


def _write_feed(df: DataFrame, output: str, file_prefix: str) -> None:
    write_tsv(filter_not_null(df, *DAY_AREA_KEYS), output, file_prefix=file_prefix)
    write_rejected(df.filter("log_date IS NULL OR area_id IS NULL"), output)


def _build_named_report(report: DataFrame, entries: DataFrame) -> DataFrame:
    return attach_area_names(report, entries, balanced=True).select(*NAMED_REPORT.names)
