"""Readers for the area lookup, stored as text, a zip archive or a Parquet table.

Every reader returns one *entry* per line: ``area_id``, ``area_name``, the sort key ``place``, the
source line (``folder``, ``file_name``, ``raw_line``) and any validation error in ``problem``.
:func:`adtally.operators.areas.build_area_name_lookup` deduplicates entries to one name per id.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    isnull,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from adtally.functions.fields import TAB, split_fields
from adtally.sources.tables import is_table_path, read_stored, table_path
from adtally.sources.text import VISIBLE_FILE_OPTIONS, read_lines, resolve_visible_paths

LINES_PER_BATCH = 50_000


def read_lookup(
    spark: SparkSession, path: str, member: str | None = None, empty_names: bool = False
) -> DataFrame:
    """Read the lookup from a zip ``member`` if given, a table if the path ends in ``.parquet``, or text.

    A line with only tabs after its id has a null name, or ``''`` if ``empty_names`` is set.
    """
    if member is not None:
        return read_zipped_lookup(spark, path, member, empty_names)
    if is_table_path(path):
        return _read_stored_entries(spark, path)
    return _parse_text_entries(read_lines(spark, path), empty_names)


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table from a data directory."""
    return _read_stored_entries(spark, table_path(data_dir, "area_info"))


def read_zipped_lookup(
    spark: SparkSession, path: str, member: str, empty_names: bool = False
) -> DataFrame:
    """Read the lookup from the zip member named exactly ``member``, failing if an archive lacks it.

    Zip members are not splittable, so each archive is read by a single task. Split a large lookup
    into a directory of archives: they are read in parallel and their entries ordered by archive name.
    """
    batch_size = LINES_PER_BATCH

    def extract_member_lines(batches):
        import io
        import itertools
        import zipfile

        import pyarrow as pa

        for archive in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with zipfile.ZipFile(io.BytesIO(archive["content"])) as zip_file:
                if member not in zip_file.namelist():
                    raise FileNotFoundError(f"{archive['path']} has no member {member}")
                text_stream = io.TextIOWrapper(
                    zip_file.open(member), "utf-8-sig", errors="replace"
                )
                numbered_lines = enumerate(text_stream)
                while chunk := list(itertools.islice(numbered_lines, batch_size)):
                    yield pa.record_batch(
                        {
                            "folder": [archive["path"]] * len(chunk),
                            "line_no": [line_no for line_no, _ in chunk],
                            "raw_line": [line.removesuffix("\n") for _, line in chunk],
                        }
                    )

    reader = spark.read.format("binaryFile").options(**VISIBLE_FILE_OPTIONS)
    lines = (
        reader.load(resolve_visible_paths(spark, path))
        .select("path", "content")
        .mapInArrow(
            extract_member_lines, "folder string, line_no bigint, raw_line string"
        )
        .withColumns({"file_name": lit(member), "place": struct("folder", "line_no")})
    )
    return _parse_text_entries(lines, empty_names)


def _parse_text_entries(lines: DataFrame, empty_names: bool) -> DataFrame:
    fields = split("raw_line", TAB, 3) if empty_names else split_fields(col("raw_line"))
    area_id = substring_index("raw_line", TAB, 1)
    return _validate_entries(
        lines.withColumns({"area_id": area_id, "area_name": get(fields, 1)})
    )


def _read_stored_entries(spark: SparkSession, path: str) -> DataFrame:
    folder, file_name = posixpath.split(path.rstrip("/"))
    lineage_columns = {
        "folder": lit(folder),
        "file_name": lit(file_name),
        "raw_line": concat_ws(TAB, "area_id", "area_name"),
        "place": col("line_no"),
    }
    return _validate_entries(
        read_stored(spark, path, "area_info").withColumns(lineage_columns)
    )


def _validate_entries(entries: DataFrame) -> DataFrame:
    validation_error = when(isnull("area_id"), "no_id").when(
        isnull("area_name"), "no_name"
    )
    return entries.select(
        "area_id",
        "area_name",
        "place",
        "folder",
        "file_name",
        "raw_line",
        validation_error.alias("problem"),
    )
