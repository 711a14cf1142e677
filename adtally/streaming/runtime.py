"""Helpers for starting and awaiting streaming queries and deduplicating streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.session import default_settings, is_single_machine

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query, applying state store defaults for any settings not configured on the session."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    default_conf = dict(STATE_SETTINGS)
    if is_single_machine(spark):
        # Each shuffle partition has its own state store, and streaming does not coalesce partitions.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session configuration when it starts.
    with default_settings(spark, default_conf):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def with_arrival_time(stream: DataFrame) -> DataFrame:
    """Add an ``arrival`` column with the micro-batch timestamp, which is stable across replays."""
    return stream.withColumn("arrival", current_timestamp())


def is_new_group() -> Column:
    """Return the ``is_new`` aggregate: in update mode, true if the group first appears in this batch."""
    return (F.min("arrival") == F.max("arrival")).alias("is_new")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation combines
    them before the shuffle, so heavily duplicated rows do not cause skew.
    """
    groups = with_arrival_time(stream).groupBy(*stream.columns).agg(is_new_group())
    return groups.filter("is_new").drop("is_new")
