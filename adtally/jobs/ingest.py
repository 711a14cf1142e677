"""Profile raw log files and incrementally ingest them into the log table."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    when,
)

from adtally.errors import ChangedInputError
from adtally.functions.dates import date_partition_value
from adtally.functions.fields import split_fields
from adtally.operators.parsing import parse_lines
from adtally.session import materialize
from adtally.sinks.publish import publishing, validate_no_path_overlap
from adtally.sinks.rejects import write_with_rejects
from adtally.sinks.text import write_tsv
from adtally.sources.filesystem import FileSystem, get_glob_base_path
from adtally.sources.layouts import LOG
from adtally.sources.tables import is_table_path
from adtally.sources.text import (
    PIECE_FOLDER,
    Paths,
    list_files,
    extract_shard_name,
    read_lines,
    read_listed_files,
    decode_uri,
    resolve_visible_paths,
)

FILES_PER_LOAD = 10_000
LOADED_FILES = "_files"
STORED_COLUMNS = (*LOG.names, "file_date", "file_name")
STORED_SCHEMA = f"{LOG.ddl}, file_date string, file_name string, load int, day string"
COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|zst)\z"


def scan_log_folders(spark: SparkSession, pattern: str) -> DataFrame:
    """Return line and byte counts per log file for a file path, directory or glob pattern.

    ``folder`` is relative to the last directory in ``pattern`` before any wildcard, and ``file_name``
    omits the compression suffix. Sizes are uncompressed, so compression does not affect the result.
    """
    line = col("raw_line")
    counts_df = (
        read_lines(spark, pattern)
        .groupBy("folder", "file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(line == "").alias("empty_lines"),
            count_if(size(split_fields(line)) == len(LOG.names)).alias(
                "nine_field_lines"
            ),
            F.sum(octet_length(line)).alias("byte_count"),
        )
    )
    if is_table_path(pattern):
        return counts_df
    base_path = get_glob_base_path(FileSystem(spark).absolute(pattern))
    relative_folder = substr(decode_uri(col("folder")), lit(len(base_path) + 2))
    shard_folder = extract_shard_name(col("folder"), PIECE_FOLDER)
    uncompressed_name = regexp_replace("file_name", COMPRESSION_SUFFIX, "")
    return counts_df.withColumns(
        {
            "folder": coalesce(shard_folder, relative_folder),
            "file_name": when(shard_folder.isNull(), uncompressed_name).otherwise(
                col("file_name")
            ),
        }
    )


def write_folder_scan(
    spark: SparkSession, pattern: str, output: str, *, replace: bool = False
) -> None:
    """Write per-file counts of lines, empty lines, nine-field lines and bytes."""
    with publishing(spark, output, pattern, replace) as staging_path:
        write_tsv(
            scan_log_folders(spark, pattern).orderBy("folder", "file_name"),
            staging_path,
        )


def ingest_log(
    spark: SparkSession, source: Paths, table: str, *, strict: bool = False
) -> int:
    """Ingest new log files into the log table and return the number of files loaded.

    Each batch of up to 10,000 files becomes a ``load=<n>`` partition containing the rows by day, the
    rejected lines and a file manifest. Data and manifest are committed atomically, so retries are safe
    and loaded files are never reopened. The call fails if a loaded file's size has changed.
    ``file_date`` is the first eight-digit sequence in the file name, or ``''``. All other jobs read
    the result as the ``ad_log`` table.
    """
    fs = FileSystem(spark)
    validate_no_path_overlap(fs, table, source)
    fs.make_folder(table)
    load_id = max(map(int, fs.partition_values(table, "load")), default=-1) + 1
    file_count = 0
    new_files_df = _find_new_files(spark, source, table)
    # Stage every load before publishing any, so an invalid line in strict mode commits nothing.
    with ExitStack() as stack:
        while batch := new_files_df.orderBy("uri").limit(FILES_PER_LOAD).collect():
            staging_path = stack.enter_context(
                publishing(spark, f"{table}/load={load_id}")
            )
            parsed_df = parse_lines(read_listed_files(spark, batch), LOG).withColumns(
                {
                    "file_date": regexp_extract("file_name", "[0-9]{8}", 0),
                    "day": date_partition_value("log_date"),
                }
            )
            write_with_rejects(parsed_df, STORED_COLUMNS, staging_path, "day", strict)
            in_batch = col("uri") <= batch[-1].uri
            new_files_df.filter(in_batch).write.parquet(
                f"{staging_path}/{LOADED_FILES}"
            )
            new_files_df, load_id, file_count = (
                new_files_df.filter(~in_batch),
                load_id + 1,
                file_count + len(batch),
            )
    return file_count


def _find_new_files(spark: SparkSession, source: Paths, table: str) -> DataFrame:
    source_files_df = list_files(spark, source).distinct()
    if not FileSystem(spark).partition_values(table, "load"):
        return materialize(source_files_df)
    manifest_paths = resolve_visible_paths(
        spark, f"{table}/load=*/{LOADED_FILES}/*.parquet"
    )
    loaded_files_df = (
        spark.read.schema(source_files_df.schema)
        .parquet(*manifest_paths)
        .select("uri", struct("length").alias("loaded"))
    )
    joined_df = source_files_df.join(loaded_files_df, "uri", "left")
    diff_df = materialize(
        joined_df.filter(isnull("loaded") | (col("loaded.length") != col("length")))
    )
    if changed := diff_df.filter(isnotnull("loaded")).first():
        raise ChangedInputError(
            f"{changed.uri} was loaded with {changed.loaded.length} bytes and now has {changed.length};"
            " deliver further lines in a file of their own"
        )
    return diff_df.drop("loaded")


def read_ingested(
    spark: SparkSession, table: str, log_date: str | None = None
) -> DataFrame:
    """Read the table written by :func:`ingest_log`, pruning partitions to ``log_date`` if given."""
    df = spark.read.schema(STORED_SCHEMA).parquet(table)
    if log_date is not None:
        df = df.filter(col("day") == date_partition_value(lit(log_date)))
        df = df.filter(col("log_date") == log_date)
    return df.select(*STORED_COLUMNS)
