"""Readers that load text files as raw lines or typed rows."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    substr,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from adtally.operators.parsing import parse_area_feeds, parse_lines, require_valid_lines
from adtally.sources.filesystem import (
    HIDDEN_PREFIXES,
    FileSystem,
    get_glob_base_path,
    literal_pattern,
)
from adtally.sources.layouts import USER_FILE_PREFIX, Layout
from adtally.sources.tables import (
    LINE_TABLE_SCHEMA,
    file_stream_options,
    filter_completed_uploads,
    is_table_path,
    empty_dataframe,
)

Paths = str | Sequence[str]

VISIBLE_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[!_.]*"}
# A file may be sharded as folder_hex=<folder>/file_hex=<file>/*, with both names hex-encoded.
# Encoding allows names the file system would reject and prevents format or codec detection by extension.
PIECE_FOLDER = "folder_hex"
PIECE_FILE = "file_hex"


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def resolve_visible_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve files, directories or globs to distinct paths, escaped so Spark reads them literally."""
    fs = FileSystem(spark)
    matched_paths = [
        match for path in to_path_list(paths) for match in fs.matches(path)
    ]
    return [literal_pattern(match) for match in dict.fromkeys(matched_paths)]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read plain or compressed text from files, directories or globs, one row per line.

    Files and directories whose name starts with ``_`` or ``.`` are skipped as incomplete uploads.
    A path or glob ending in ``.parquet`` is read as an archive of text files: a table with one row
    per line. Sharded files are returned under their original file name.

    Returns:
        ``folder`` (a URI), ``file_name``, ``raw_line`` and ``place``. Sorting by ``place`` orders
        rows by file path, then by position in the file, regardless of input splits.
    """
    text_paths, archive_paths = (
        resolve_visible_paths(spark, path_group)
        for path_group in _split_paths_by_format(paths)
    )
    return _read_text_and_archives(spark, text_paths, archive_paths)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text lines, processing each file once. Like :func:`read_lines`, but without ``place``."""
    lines = spark.readStream.options(
        **{**file_stream_options(spark), **VISIBLE_FILE_OPTIONS}
    ).text(path)
    base_path = get_glob_base_path(FileSystem(spark).absolute(path))
    if get_glob_base_path(path) != path:
        # Spark skips hidden directories during listing, but not those matched by a wildcard.
        depth = sum(segment != "" for segment in base_path.split("/"))
        lines = lines.filter(
            ~col("_metadata.file_path").rlike(rf"\A([^/]+/+){{{depth},}}[_.]")
        )
    return _filter_visible_shards(lines).select(*_line_columns())


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the non-empty files :func:`read_lines` would read, as ``uri``, ``length`` and ``is_archive``."""
    reader = spark.read.format("binaryFile").options(**VISIBLE_FILE_OPTIONS)
    uri = col("_metadata.file_path").alias("uri")
    text_files, archive_files = (
        _filter_visible_shards(
            reader.load(resolve_visible_paths(spark, path_group))
        ).select(uri, "length", lit(is_archive).alias("is_archive"))
        for is_archive, path_group in zip(
            (False, True), _split_paths_by_format(paths), strict=True
        )
    )
    return text_files.union(archive_files)


def read_listed_files(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Read only the given files (rows from :func:`list_files`), as :func:`read_lines` would."""
    text_paths, archive_paths = [], []
    for file in files:
        (archive_paths if file.is_archive else text_paths).append(
            literal_pattern(unquote(file.uri))
        )
    return _read_text_and_archives(spark, text_paths, archive_paths)


def read_tsv(
    spark: SparkSession, paths: Paths, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Read TSV files as typed rows, failing on missing fields or invalid numbers.

    ``keep`` lists columns from :func:`read_lines` to append after the layout's columns.
    """
    return require_valid_lines(
        parse_lines(read_lines(spark, paths), layout), [*layout.names, *keep]
    )


def read_tagged_area_feeds(
    spark: SparkSession, paths: Paths, prefix: str = USER_FILE_PREFIX
) -> DataFrame:
    """Read traffic and user-count files in one scan, choosing each file's layout by its base name.

    See :func:`adtally.operators.parsing.parse_area_feeds` for the output columns.
    """
    return parse_area_feeds(read_lines(spark, paths), prefix)


def read_partitioned_text(
    spark: SparkSession, path: str, partition_column: str, within: str | None = None
) -> DataFrame:
    """Read Hive-style partitioned text, returning ``partition_column`` and ``raw_line``.

    ``within`` is the parent partition column, if any.
    """
    schema = StructType().add(partition_column, "string").add("raw_line", "string")
    if not FileSystem(spark).partition_values(path, within or partition_column):
        return empty_dataframe(spark, schema)
    # Spark writes empty strings and nulls to the same default partition.
    return (
        spark.read.schema(schema)
        .text(path)
        .fillna("", partition_column)
        .select(*schema.names)
    )


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI or URI component."""
    # url_decode uses form encoding, where "+" is a space; in a file URI it is a literal plus sign.
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def extract_shard_name(uri: Column, partition_key: str) -> Column:
    """Decode the name in a URI's ``PIECE_FOLDER`` or ``PIECE_FILE`` segment, or return null if absent."""
    hex_name = substring_index(substring_index(uri, f"/{partition_key}=", -1), "/", 1)
    return when(uri.contains(f"/{partition_key}="), unhex(hex_name).cast("string"))


def _split_paths_by_format(paths: Paths) -> tuple[list[str], list[str]]:
    """Split ``paths`` into text paths and Parquet archive paths."""
    path_list = to_path_list(paths)
    return [path for path in path_list if not is_table_path(path)], [
        path for path in path_list if is_table_path(path)
    ]


def _filter_visible_shards(df: DataFrame) -> DataFrame:
    for partition_key in (PIECE_FOLDER, PIECE_FILE):
        for prefix in HIDDEN_PREFIXES:
            df = df.filter(
                ~col("_metadata.file_path").contains(
                    f"/{partition_key}={ord(prefix):X}"
                )
            )
    return df


def _read_text_and_archives(
    spark: SparkSession, text_paths: list[str], archive_paths: list[str]
) -> DataFrame:
    lines = _read_text(spark, text_paths)
    return (
        lines.unionByName(_read_archives(spark, archive_paths))
        if archive_paths
        else lines
    )


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    sequence = monotonically_increasing_id().alias("sequence")
    sort_key = struct(
        "_metadata.file_path", "_metadata.file_block_start", sequence
    ).alias("place")
    return _filter_visible_shards(
        spark.read.options(**VISIBLE_FILE_OPTIONS).text(paths)
    ).select(*_line_columns(), sort_key)


def _read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    sort_key = struct(
        concat_ws("/", "folder", "file_name").alias("file_path"),
        lit(0).cast("bigint").alias("file_block_start"),
        col("line_no").alias("sequence"),
    )
    lines = filter_completed_uploads(
        spark.read.schema(LINE_TABLE_SCHEMA).parquet(*paths)
    )
    return lines.select("folder", "file_name", "raw_line", sort_key.alias("place"))


def _line_columns() -> list[Column]:
    file_path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    # This runs for every line, and substr is several times faster on binary than on strings.
    folder = substr(
        file_path.cast("binary"),
        lit(1),
        octet_length(file_path) - octet_length(file_name) - 1,
    )
    return [
        folder.cast("string").alias("folder"),
        coalesce(
            extract_shard_name(file_path, PIECE_FILE), decode_uri(file_name)
        ).alias("file_name"),
        col("value").alias("raw_line"),
    ]
