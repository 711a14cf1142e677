"""Parquet table writers."""

from pyspark.sql import DataFrame

from adtally.session import default_settings
from adtally.sinks.publish import publishing
from adtally.sources.text import Paths

# Opening hundreds of files is slow even with few rows, so keep small writes parallel.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, with balanced file sizes.

    Rows are rebalanced first, so a rare value produces one file instead of one per task, and
    Spark splits a skewed value across tasks and files according to its size.
    """
    with default_settings(df.sparkSession, SMALL_WRITE_SETTINGS):
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            path
        )


def write_low_cardinality_partitions(
    df: DataFrame, path: str, partition_col: str, max_partitions: int
) -> None:
    """Write Parquet partitioned by a column with at most ``max_partitions`` distinct values.

    Each task streams its rows to one open writer per output partition. By default, Spark would
    buffer all of a task's rows in memory to sort them by the partition column.
    """
    # Spark falls back to sorting as soon as the limit is reached, so it must be one higher.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(max_partitions + 1)
    }
    with default_settings(df.sparkSession, writer_settings):
        df.write.partitionBy(partition_col).parquet(path)


def publish_table(
    df: DataFrame, output: str, inputs: Paths = (), replace: bool = False
) -> DataFrame:
    """Publish ``df`` as Parquet and return the published table."""
    with publishing(df.sparkSession, output, inputs, replace) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(output)
