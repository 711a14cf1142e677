"""Column expressions and a lookup join shared by the text operators. Everything runs in the JVM."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from adtally.operators.joins import join_lookup, unique_column_name

WHITESPACE = " \t\n\x0b\x0c\r"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with ``''``."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    # For ASCII-only text, lower() is equivalent to translate() and several times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    values: Column, width: int, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Return an array of ``func(position, window)`` for each sliding window of ``width`` values."""

    def map_windows(items: Column) -> Column:
        last_start = size(items) - width
        results = transform(
            sequence(lit(0), last_start),
            lambda pos: func(pos, [items[pos + n] for n in range(width)]),
        )
        return when(last_start >= 0, results).otherwise(array())

    return let(values, map_windows)


def document_key() -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or shared by different texts."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(null_to_empty("text")).alias("text_hash"))


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` on ``key`` and add the columns that ``build_columns`` derives from the matched value.

    ``lookup`` has two columns: unique keys and their values. The value is null for unmatched keys.
    Fields of a struct key are compared null-safely. The lookup is broadcast if its measured size
    allows; otherwise hot keys are split.
    """
    key_name = unique_column_name("key", df)
    value_name = unique_column_name("value", df)
    keyed = df.withColumn(key_name, key)
    joined = join_lookup(keyed, lookup.toDF(key_name, value_name), [key_name], how)
    return joined.withColumns(dict(build_columns(col(value_name)))).drop(
        key_name, value_name
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is not in the single column of ``keys``."""
    flag_name = unique_column_name("unwanted", docs)
    excluded_keys = keys.distinct().select("*", lit(True))
    flagged = with_lookup(
        docs,
        document_key(),
        excluded_keys,
        lambda is_excluded: {flag_name: is_excluded},
    )
    return flagged.filter(col(flag_name).isNull()).drop(flag_name)
