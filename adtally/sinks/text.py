"""Writers for headerless, unquoted, tab-separated UTF-8 text.

Row order is preserved: a sorted DataFrame produces sorted output when read in file name order.
The path must not exist; :func:`adtally.sinks.publish.publishing` provides one and handles overwrites.

Readers strip a byte order mark (BOM) at the start of a file. If the first line starts with a BOM,
an extra one is prepended so that the line round-trips unchanged.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from adtally.functions.fields import contains_delimiter, join_fields
from adtally.operators.ordering import POSITION_MASK
from adtally.sources.text import PIECE_FILE, PIECE_FOLDER

BYTE_ORDER_MARK = "\ufeff"
SINGLE_FILE_PER_TASK_OPTIONS = {"maxRecordsPerFile": "0"}


def write_lines(lines: DataFrame, path: str, file_prefix: str = "part") -> None:
    """Write the ``raw_line`` column unchanged."""
    line = col("raw_line")
    is_first_line = monotonically_increasing_id().bitwiseAND(POSITION_MASK) == 0
    escaped_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    writer = lines.select(escaped_line.otherwise(line)).write.options(
        **SINGLE_FILE_PER_TASK_OPTIONS
    )
    writer.option("mapreduce.output.basename", file_prefix).text(path)


def append_partitioned_lines(
    lines: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str = "none",
) -> None:
    """Append ``raw_line`` unchanged, partitioned by ``partition_cols``. Row order is not preserved."""

    def append_lines(df: DataFrame) -> None:
        df.write.mode("append").options(**SINGLE_FILE_PER_TASK_OPTIONS).partitionBy(
            *partition_cols
        ).text(path, compression)

    lines = lines.select(*partition_cols, "raw_line")
    has_bom = col("raw_line").startswith(BYTE_ORDER_MARK)
    append_lines(lines.filter(~has_bom))
    if not (bom_lines := lines.filter(has_bom)).isEmpty():
        append_lines(
            _stable_sort_within_partitions(
                bom_lines.mapInArrow(_escape_leading_bom, bom_lines.schema),
                partition_cols,
            )
        )


def append_sharded_files(
    lines: DataFrame, path: str, compression: str = "none"
) -> None:
    """Append lines as text, encoding ``folder`` and ``file_name`` so that arbitrary values round-trip.

    Each task writes its own shard of a file, which avoids a shuffle and parallelizes large files.
    """
    encoded_df = lines.withColumns(
        {PIECE_FOLDER: F.hex("folder"), PIECE_FILE: F.hex("file_name")}
    )
    append_partitioned_lines(encoded_df, path, [PIECE_FOLDER, PIECE_FILE], compression)


def write_tsv(
    df: DataFrame, path: str, null_as: str = "", file_prefix: str = "part"
) -> None:
    """Write ``df`` as TSV. The write fails if a value contains a tab, CR or LF.

    Args:
        df: The rows to write, with columns in output order.
        path: The directory to create.
        null_as: The string written for null values.
        file_prefix: The prefix for output file names.
    """
    write_lines(df.select(_format_tsv_line(df, df.columns, null_as)), path, file_prefix)


def write_partitioned_tsv(
    df: DataFrame, path: str, partition_col: str, null_as: str = ""
) -> None:
    """Write the non-partition columns as TSV into ``<partition_col>=<value>`` directories.

    Each task writes its own share of every output partition, so large ones are written in parallel.
    ``df`` is scanned for BOMs first, so materialize it if it is expensive to compute.
    """
    fields = [name for name in df.columns if name != partition_col]
    lines = df.select(partition_col, _format_tsv_line(df, fields, null_as))
    if not df.filter(
        join_fields(fields[:1], null_as).startswith(BYTE_ORDER_MARK)
    ).isEmpty():
        lines = lines.mapInArrow(_escape_leading_bom, lines.schema)
    _stable_sort_within_partitions(lines, [partition_col]).write.options(
        **SINGLE_FILE_PER_TASK_OPTIONS
    ).partitionBy(partition_col).text(path)


def _stable_sort_within_partitions(
    lines: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Stably sort each task's rows by ``partition_cols``, since the writer's own sort is not stable."""
    indexed_df = lines.withColumn("arrival", monotonically_increasing_id())
    return indexed_df.sortWithinPartitions(*partition_cols, "arrival").drop("arrival")


def _escape_leading_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Double any leading BOM on the first line that a task writes to each output partition."""
    seen_partitions = set()
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            *partition_values, line = row.values()
            if tuple(partition_values) not in seen_partitions and line.startswith(
                BYTE_ORDER_MARK
            ):
                row["raw_line"] = BYTE_ORDER_MARK + line
            seen_partitions.add(tuple(partition_values))
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _format_tsv_line(df: DataFrame, fields: Sequence[str], null_as: str) -> Column:
    line = join_fields(fields, null_as)
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in fields and data_type == "string"
    ]
    delimiter_error = raise_error(
        concat(lit("a value holds a tab or a line end: "), line)
    )
    return (
        when(contains_delimiter(string_cols), delimiter_error)
        .otherwise(line)
        .alias("raw_line")
    )
