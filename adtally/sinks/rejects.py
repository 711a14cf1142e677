"""Quarantine invalid input in the ``_rejected`` directory under a job's output.

Spark writes one result per pass, and caching parsed lines costs more than reparsing them. Logs and
feeds are too large to scan twice, so their invalid lines are carried through the job's aggregation
(:func:`counting`, :func:`keeping_greatest`) or write (:func:`write_with_rejects`). Other input is
read twice (:func:`screening`). With ``strict``, each of these fails on an invalid line instead.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StringType, StructField, StructType

from adtally.functions.measures import event_counts
from adtally.operators.metrics import count_events, get_latest_per_key
from adtally.operators.parsing import (
    INVALID_LINE_COLUMNS,
    filter_invalid_lines,
    require_valid_lines,
    filter_valid_lines,
)
from adtally.session import materialize
from adtally.sinks.parquet import write_partitioned
from adtally.sources.filesystem import FileSystem, literal_pattern
from adtally.sources.tables import empty_dataframe

REJECTED_DIR = "_rejected"


@contextmanager
def screening(
    parsed: DataFrame, columns: Sequence[str], output: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield ``columns`` of the valid lines, then quarantine invalid lines under ``output``."""
    if strict:
        yield require_valid_lines(parsed, columns)
        return
    yield filter_valid_lines(parsed).select(*columns)
    write_rejected(filter_invalid_lines(parsed), output)


@contextmanager
def counting(
    parsed: DataFrame, keys: Sequence[str], output: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield ``pv`` and ``click`` counts per key for valid log lines, then quarantine invalid lines."""
    if strict:
        yield materialize(
            count_events(require_valid_lines(parsed, [*keys, "view_type"]), keys)
        )
        return
    # Grouping by input position puts each invalid line in its own group, preserving duplicates.
    counts_df = materialize(
        parsed.filter(isnotnull("view_type") | isnotnull("problem"))
        .groupBy(
            *keys, *_null_if_valid([*INVALID_LINE_COLUMNS, "place"], unless_in=keys)
        )
        .agg(*event_counts())
    )
    yield filter_valid_lines(counts_df).select(*keys, "pv", "click")
    write_rejected(filter_invalid_lines(counts_df), output)


@contextmanager
def keeping_greatest(
    parsed: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    output: str,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Yield the maximum valid line per key, ordered by ``columns``, then quarantine invalid lines."""
    if strict:
        yield materialize(
            get_latest_per_key(require_valid_lines(parsed, columns), keys, [])
        )
        return
    reject_keys = [*INVALID_LINE_COLUMNS, "place"]
    lines = parsed.select(*columns, *_null_if_valid(reject_keys, unless_in=columns))
    deduplicated_df = materialize(get_latest_per_key(lines, [*keys, *reject_keys], []))
    yield filter_valid_lines(deduplicated_df).select(*columns)
    write_rejected(filter_invalid_lines(deduplicated_df), output)


def write_with_rejects(
    parsed: DataFrame,
    columns: Sequence[str],
    output: str,
    partition_col: str,
    strict: bool = False,
) -> None:
    """Write ``columns`` of the valid lines as Parquet, partitioned by ``partition_col``.

    Invalid lines are written in the same pass as an extra partition. The files of valid rows
    therefore also include the columns that describe an invalid line, all null.
    """
    if strict:
        df = require_valid_lines(parsed, [*columns, partition_col])
    else:
        partition_expr = (
            when(isnull("problem"), col(partition_col))
            .otherwise(REJECTED_DIR)
            .alias(partition_col)
        )
        df = parsed.select(
            *columns,
            *_null_if_valid(INVALID_LINE_COLUMNS, unless_in=columns),
            partition_expr,
        )
    write_partitioned(df, output, partition_col)
    fs = FileSystem(parsed.sparkSession)
    if fs.exists(f"{output}/{partition_col}={REJECTED_DIR}"):
        fs.rename(
            f"{output}/{partition_col}={REJECTED_DIR}", f"{output}/{REJECTED_DIR}"
        )


def write_rejected(rejected_df: DataFrame, output: str) -> None:
    """Write rejected rows as Parquet, rebalancing to avoid one small file per task."""
    rejected_df.hint("rebalance").write.parquet(f"{output}/{REJECTED_DIR}")


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejected rows under ``output``, which may be a glob pattern."""
    fs = FileSystem(spark)
    rejected_dirs = [f"{match}/{REJECTED_DIR}" for match in fs.matches(output)]
    existing_dirs = [literal_pattern(path) for path in rejected_dirs if fs.exists(path)]
    if not existing_dirs:
        return empty_dataframe(
            spark,
            StructType([StructField(c, StringType()) for c in INVALID_LINE_COLUMNS]),
        )
    return spark.read.parquet(*existing_dirs)


def _null_if_valid(columns: Sequence[str], unless_in: Sequence[str]) -> list[Column]:
    """Return expressions that null out ``columns`` for valid lines, omitting those in ``unless_in``."""
    is_invalid = isnotnull("problem")
    return [
        when(is_invalid, col(name)).alias(name)
        for name in columns
        if name not in unless_in
    ]
