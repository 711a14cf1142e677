"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from adtally.operators.frequent import build_hot_key_predicate
from adtally.session import materialize, default_num_partitions

BROADCAST_BYTES = 64 * 2**20
# Size of one value in a broadcast hash table, excluding any string or binary payload.
BYTES_PER_VALUE = 16
# Each salt value of a hot key needs its own copy of the key's lookup row.
MAX_HOT_KEY_SPLITS = 1024


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    balanced: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key; ``how`` is left or inner.

    The lookup is materialized and its size estimated first. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise both sides are shuffled, with hot keys salted across tasks.
    Detecting hot keys takes an extra pass over ``rows``; set ``balanced`` to skip it when the keys
    cannot be skewed, as in a report with one row per key and day.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup join is 'left' or 'inner', not {how!r}")
    lookup = materialize(lookup)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if balanced:
        return _shuffle_join(rows, lookup, keys, how)
    return _salted_join(rows, lookup, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, avoiding a window that would put a whole group in one task.

    ``rows`` is read more than once, so materialize it first if it is expensive to compute.
    """
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether its estimated size is small enough to broadcast.

    Always returns False if the session disables broadcast joins with a negative threshold.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    column_sizes = (
        _estimate_size_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    (total_bytes,) = rows.agg(F.sum(sum(column_sizes, lit(BYTES_PER_VALUE)))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used in any of ``dfs``, based on the lowercase ``name``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(BYTES_PER_VALUE).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return base_size + coalesce(octet_length(value), lit(0))
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                base_size,
            )
        case ArrayType():
            array_size = aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            )
            return coalesce(array_size, base_size)
        case MapType():
            keys_size = _estimate_size_bytes(
                map_keys(value), ArrayType(data_type.keyType)
            )
            return keys_size + _estimate_size_bytes(
                map_values(value), ArrayType(data_type.valueType)
            )
        case _:
            return base_size


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Force a sort-merge join; otherwise Spark could underestimate the lookup's size and broadcast it.
    return rows.join(lookup.hint("merge"), list(keys), how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_partitions = default_num_partitions(rows.sparkSession)
    num_salts = min(num_partitions, MAX_HOT_KEY_SPLITS)
    # A key is hot if it alone would fill a quarter of an average partition.
    is_hot = build_hot_key_predicate(
        rows, keys, share=0.25 / num_partitions, min_rows=num_salts
    )
    # Salting by partition id also spreads identical rows and, unlike a random salt, is
    # deterministic across task retries.
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    key_casts = {
        key: col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys
    }
    salt_column = unique_column_name("split", rows, lookup)
    replicated_lookup = lookup.withColumns(key_casts).withColumn(
        salt_column, explode(all_salts)
    )
    salted_rows = rows.withColumn(salt_column, row_salt)
    return _shuffle_join(
        salted_rows, replicated_lookup, [*keys, salt_column], how
    ).drop(salt_column)
