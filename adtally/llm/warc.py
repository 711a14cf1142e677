"""Write pages to WARC archives and read archives of any size in parallel.

Spark treats gzip files as non-splittable. However, each WARC record is a separate gzip member, so
a task can start at any offset: it finds the first member in its split and reads the records that
start within that split. Tasks open files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from adtally.llm.columns import null_to_empty, with_lookup
from adtally.llm.warc_format import (
    CorruptArchiveError,
    build_page_record,
    read_records_in_range,
)
from adtally.session import default_num_partitions
from adtally.sinks.publish import publishing
from adtally.sources.filesystem import FileSystem

SUFFIX = ".warc.gz"
SPLIT_BYTES = 8 * 2**20
BUFFER_BYTES = 2**20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    is written as a response, and the others as revisits that refer to it. Rows tied for that ID,
    such as duplicate rows, are all responses, and null IDs sort lowest. Null HTML becomes an empty
    payload, and payloads are never truncated. A null or empty URL is written as ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored. Empty
    input produces an empty directory.

    The directory is published atomically, and a task that runs twice still leaves only one file.

    Args:
        date: The capture time to record. Defaults to the current time.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    content_hash = unhex(sha2("payload", 256))
    page_ref = struct("page_id", "url")
    eligible = payloads.where(octet_length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy(content_hash.alias("content")).agg(
        F.max(page_ref).alias("last"), count("*").alias("size")
    )
    originals = groups.where(col("size") > 1).select("content", "last")

    def resolve_original(canonical: Column) -> dict[str, Column]:
        return {
            "original": when(
                ~canonical["page_id"].eqNullSafe(col("page_id")), canonical
            )
        }

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    filesystem = FileSystem(spark)
    with publishing(spark, output) as staging_dir:
        filesystem.make_folder(staging_dir)
        write = partial(
            _write_file, folder=filesystem.absolute(staging_dir), date=timestamp
        )
        counts = with_lookup(
            payloads, content_hash, originals, resolve_original
        ).mapInArrow(write, "records bigint")
        return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at a path or glob into one :data:`RECORD_SCHEMA` row per record.

    Files are read in splits of ``split_bytes``; the split size does not affect the result. ``offset``
    and ``length`` locate a record's gzip member in its ``file``. A response's ``payload`` is the HTTP
    body as stored, from which its size and base32 SHA-1 are computed. A revisit has no payload, so
    both come from its headers, and ``refers_to`` is the ``page_id`` that holds the payload. Missing
    fields are null. Empty files and directories produce no rows. A corrupt file fails the job with
    its path and byte offset. An archive nested in a payload is not expanded into records.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup="true"
    )
    files = reader.load(path).select("path", "length").where(col("length") > 0)
    offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("begin", explode(offsets)).repartition(
        default_num_partitions(spark), "path", "begin"
    )
    return splits.mapInArrow(
        partial(_read_ranges, split_bytes=split_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden file for this task attempt, then commit it by renaming."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, output_dir = _locate(folder)
    final_path = f"{output_dir}/part-{TaskContext.get().partitionId():05}{SUFFIX}"
    temp_path = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
    num_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                file.write(build_page_record(**page, date=date))
            num_records += batch.num_rows
    if filesystem.get_file_info(final_path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, final_path)
    yield pa.record_batch({"records": [num_records]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, file_path = _locate(split["path"])
        with io.BufferedReader(
            filesystem.open_input_file(file_path), BUFFER_BYTES
        ) as file:
            records = read_records_in_range(
                file, split["begin"], split["begin"] + split_bytes, split["length"]
            )
            try:
                yield from _batch_records(
                    record | {"file": split["path"]} for record in records
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{split['path']}: {error}") from error


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + len(record.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path, which is not percent-encoded, to a PyArrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
