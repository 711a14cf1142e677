"""Validate the manually maintained area lookup table before use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from adtally.operators.areas import build_area_name_lookup
from adtally.operators.filters import filter_not_null
from adtally.operators.joins import join_lookup, with_group_aggregates
from adtally.operators.ordering import with_row_number
from adtally.operators.parsing import require_valid_lines
from adtally.sinks.publish import publishing
from adtally.sinks.text import write_tsv
from adtally.sources.lookup import read_lookup
from adtally.sources.tables import read_stored


def check_area_lookup(
    spark: SparkSession,
    lookup: str,
    log: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Publish the deduplicated lookup to ``<output>/lookup`` and report the dropped lines.

    A line without a name is marked ``refused``; one overridden by a later line is marked ``replaced``.
    The report is written as Parquet to ``<output>/report`` and returned. It lists each dropped line's
    position, the current name for its area id, and the number of log rows with that id.
    """
    with publishing(spark, output, [lookup, log], replace) as staging_path:
        lookup_df, columns = read_lookup(spark, lookup), [
            "area_id",
            "area_name",
            "place",
        ]
        lookup_df = (
            require_valid_lines(lookup_df, columns)
            if strict
            else lookup_df.select(*columns)
        )
        numbered_df = with_row_number(lookup_df.orderBy("place"))
        write_tsv(
            build_area_name_lookup(numbered_df).select("area_id", "area_name"),
            f"{staging_path}/lookup",
        )
        report_df = _find_dropped_lookup_lines(
            numbered_df, read_stored(spark, log, "ad_log")
        )
        report_df.write.parquet(f"{staging_path}/report")
    return spark.read.schema(report_df.schema).parquet(f"{output}/report")


def _find_dropped_lookup_lines(lookup_df: DataFrame, log: DataFrame) -> DataFrame:
    has_name = isnotnull("area_name")
    latest_entry = F.max(when(has_name, struct("row_no", "area_name"))).alias(
        "in_force"
    )
    with_latest_df = with_group_aggregates(lookup_df, ["area_id"], latest_entry)
    dropped_df = with_latest_df.filter(
        ~col("row_no").eqNullSafe(col("in_force.row_no"))
    )
    area_counts_df = filter_not_null(log, "area_id").groupBy("area_id").count()
    return join_lookup(dropped_df, area_counts_df, ["area_id"]).select(
        col("row_no").alias("file_line"),
        "area_id",
        "area_name",
        when(has_name, "replaced").otherwise("refused").alias("status"),
        col("in_force.area_name").alias("current_name"),
        coalesce("count", lit(0)).alias("log_rows"),
    )
