"""Streaming sinks: upserted report tables and append-only directories.

Spark may replay the last micro-batch after a restart. Every sink here records the batch ID together
with the rows, which makes writes idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.operators.metrics import get_latest_per_key
from adtally.session import cached
from adtally.sinks.parquet import write_partitioned
from adtally.sinks.publish import publishing
from adtally.sinks.versioned import (
    PARTITION_COLUMN,
    MergeRule,
    VersionedTable,
    collect_partition_names,
)
from adtally.sources.filesystem import FileSystem, literal_pattern
from adtally.sources.tables import empty_dataframe
from adtally.streaming.runtime import start

REPORT = "report"
ROWS = "rows"


def checkpoint_path(output: str, name: str) -> str:
    """Return the checkpoint location for the query that writes to ``output/name``."""
    return f"{output}/_checkpoints/{name}"


def start_parquet_sink(
    rows: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stateless stream to the Parquet directory ``output/name``."""
    writer = rows.writeStream.format("parquet").option("path", f"{output}/{name}")
    return start(rows.sparkSession, writer, checkpoint_path(output, name), every)


def for_each_update(
    updates: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``handle`` with each micro-batch and its batch ID."""
    writer = updates.writeStream.outputMode("update").foreachBatch(handle)
    return start(updates.sparkSession, writer, checkpoint, every)


def start_report_upsert(
    updates: DataFrame,
    output: str,
    keys: Sequence[str],
    partition_expr: Column,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into the report table, keeping one row per key.

    ``partition_expr`` maps keys to table partitions. Each batch rewrites only the affected partitions.
    """

    def upsert_changes(
        table: VersionedTable, changes: DataFrame, parts: list[str]
    ) -> DataFrame:
        existing_rows = table.read_parts(changes.schema, parts).withColumn(
            "is_new", lit(False)
        )
        combined_rows = existing_rows.unionByName(
            changes.withColumn("is_new", lit(True))
        )
        return get_latest_per_key(combined_rows, keys, ["is_new"]).drop("is_new")

    return start_report_merge(
        updates.withColumn(PARTITION_COLUMN, partition_expr),
        output,
        upsert_changes,
        every,
    )


def start_report_merge(
    updates: DataFrame,
    output: str,
    merge_fn: Callable[[VersionedTable, DataFrame, list[str]], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Call ``merge_fn`` with the table, each batch and its affected partitions, and write the result."""
    table = VersionedTable(updates.sparkSession, f"{output}/{REPORT}")

    def merge_batch(batch_df: DataFrame, number: int) -> None:
        with cached(batch_df) as changes:
            # Even a replayed batch must be evaluated, or Spark cannot commit its state.
            partitions = collect_partition_names(changes)
            if number > table.notes().get("batch", -1):
                table.update(
                    merge_fn(table, changes, partitions), notes={"batch": number}
                )

    return for_each_update(updates, merge_batch, checkpoint_path(output, REPORT), every)


def start_layered_report_upsert(
    updates: DataFrame, output: str, rule: MergeRule, every: str | None
) -> StreamingQuery:
    """Upsert by writing only changed rows, for reports whose updates span the whole key space."""
    table = VersionedTable(updates.sparkSession, f"{output}/{REPORT}")

    def merge_batch(batch_df: DataFrame, number: int) -> None:
        # The merge is idempotent, so a replayed batch changes no rows.
        with cached(batch_df) as changes:
            table.merge(changes, rule, notes={"batch": number})

    return for_each_update(updates, merge_batch, checkpoint_path(output, REPORT), every)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current version of the streaming report in ``output``."""
    return VersionedTable(spark, f"{output}/{REPORT}").read()


def append_batch(rows: DataFrame, folder: str, number: int) -> None:
    """Publish ``rows`` to ``folder/batch=<number>``, unless that batch already exists.

    The output is partitioned by ``part`` if that column is present.
    """
    path = f"{folder}/batch={number}"
    if FileSystem(rows.sparkSession).exists(path):
        # Even a replayed batch must be evaluated, or Spark cannot commit its state.
        rows.write.format("noop").mode("append").save()
        return
    with publishing(rows.sparkSession, path) as staging_path:
        if PARTITION_COLUMN in rows.columns:
            write_partitioned(rows, staging_path, PARTITION_COLUMN)
        else:
            rows.write.parquet(staging_path)


def append_new_rows(
    spark: SparkSession, rows: DataFrame, folder: str, number: int
) -> None:
    """Append the rows not already in ``folder``, using :func:`append_batch`.

    ``rows`` must be distinct and null-free. Only matching ``part`` partitions are scanned for duplicates.
    """
    with cached(rows):
        existing_rows = read_batch_partitions(
            spark, folder, rows.schema, collect_partition_names(rows)
        )
        # Semi-join first to avoid shuffling the existing rows when the batch is small.
        duplicates = existing_rows.join(rows, rows.columns, "left_semi").select(
            *rows.columns, "batch"
        )
        new_rows = duplicates.join(rows, rows.columns, "right").filter(isnull("batch"))
        append_batch(new_rows.select(*rows.columns), folder, number)


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all rows published to ``folder`` by :func:`append_batch`, with their ``batch`` ID."""
    FileSystem(spark).make_folder(folder)
    schema_with_batch = StructType(list(schema)).add("batch", "long")
    return (
        spark.read.schema(schema_with_batch)
        .parquet(folder)
        .select(*schema.names, col("batch"))
    )


def read_batch_partitions(
    spark: SparkSession, folder: str, schema: StructType, parts: Sequence[str]
) -> DataFrame:
    """Read the given partitions as :func:`read_batches` would, without listing or opening other files."""
    schema_with_batch = StructType(list(schema)).add("batch", "long")
    pattern = (
        f"{literal_pattern(folder)}/batch=*/{PARTITION_COLUMN}={{{','.join(parts)}}}"
    )
    partition_paths = FileSystem(spark).matches(pattern, required=False)
    if not partition_paths:
        return empty_dataframe(spark, schema_with_batch)
    reader = spark.read.schema(schema_with_batch).option("basePath", folder)
    return reader.parquet(*map(literal_pattern, partition_paths)).select(
        *schema_with_batch.names
    )
