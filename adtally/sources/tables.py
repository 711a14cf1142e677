"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from adtally.functions.dates import UNDATED
from adtally.operators.filters import filter_date_range
from adtally.sources.filesystem import HIDDEN_PREFIXES
from adtally.sources.layouts import AREA_TRAFFIC, AREA_USERS, LOG, Layout

LINE_TABLE_SCHEMA = "folder string, file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "ad_log": f"{LOG.ddl}, file_date string",
    "area_traffic": AREA_TRAFFIC.ddl,
    "area_audience": AREA_USERS.ddl,
    "area_info": "line_no bigint, area_id string, area_name string",
    "ad_log_lines": LINE_TABLE_SCHEMA,
    "area_feed_lines": LINE_TABLE_SCHEMA,
    "word_lines": LINE_TABLE_SCHEMA,
    "documents": "doc_id bigint, text string",
}

# Maximum input per core in a micro-batch, which bounds batch size when a stream has a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``. The table may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data using the schema of ``table``.

    For raw line tables, lines from incomplete uploads are excluded, as in the text reader.
    """
    return _filter_table_rows(spark.read.schema(SCHEMAS[table]).parquet(path), table)


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_stored(spark, table_path(data_dir, table), table)


def read_log_days(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Read log rows with ``log_date`` between ``start`` and ``end``, compared as strings.

    If the log is partitioned by day, partitions outside the range are pruned. The undated partition
    is always scanned, because a malformed date such as ``"20190103 "`` can still sort within range.
    """
    # The day column is null if the log is not partitioned by day.
    log = spark.read.schema(f"{SCHEMAS['ad_log']}, day string").parquet(path)
    day = col("day")
    pruned_log = log.filter(day.isNull() | (day == UNDATED) | day.between(start, end))
    return filter_date_range(_filter_table_rows(pruned_log, "ad_log"), start, end)


def load_log_days(
    spark: SparkSession, data_dir: str, start: str, end: str
) -> DataFrame:
    """Read a date range from the log in a data directory. See :func:`read_log_days`."""
    return read_log_days(spark, table_path(data_dir, "ad_log"), start, end)


def load_area_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the traffic and user-count feeds from a data directory."""
    return load_table(spark, data_dir, "area_traffic"), load_table(
        spark, data_dir, "area_audience"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_stored(spark, table_path(data_dir, table), table)


def stream_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet data, processing each file once. See :func:`read_stored`."""
    # Spark treats a plain path as a directory to monitor. A glob can also match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **file_stream_options(spark)
    )
    return _filter_table_rows(reader.parquet(f"{parent}{slash}{{{name}}}"), table)


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batch size and keep old files from being skipped."""
    return {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "maxFileAge": "36500d",
    }


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it launches no tasks."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def filter_completed_uploads(lines: DataFrame) -> DataFrame:
    """Keep lines whose file name does not start with ``_`` or ``.``."""
    return lines.filter(~col("file_name").substr(1, 1).isin(*HIDDEN_PREFIXES))


def _filter_table_rows(df: DataFrame, table: str) -> DataFrame:
    # Drop columns that partition discovery adds for directories such as day=20190107.
    df = df.select(*Layout.of(SCHEMAS[table]).names)
    return filter_completed_uploads(df) if SCHEMAS[table] == LINE_TABLE_SCHEMA else df
