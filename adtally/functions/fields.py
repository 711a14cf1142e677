"""Expressions for splitting delimited text, parsing numeric fields and joining fields into lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    rtrim,
    split,
    when,
)

TAB = "\t"

# Patterns for valid numeric fields. A plain cast would also accept padding, "1.0" or "1d".
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
NUMBER_TEXT = {"int": INTEGER_TEXT, "bigint": INTEGER_TEXT, "float": DECIMAL_TEXT}


def split_fields(line: Column, separator: str = TAB) -> Column:
    """Split a line into untrimmed fields, dropping trailing empty fields.

    An empty line yields one empty field; a line containing only separators yields none.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    pattern = re.escape(separator)
    trimmed = rtrim(line, lit(separator))
    return (
        when(~line.endswith(separator), split(line, pattern))
        .when(trimmed != "", split(trimmed, pattern))
        .otherwise(array().cast("array<string>"))
    )


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not produce an extra line."""
    normalized = when(
        text.contains("\r"), regexp_replace(text, "\r\n?", "\n")
    ).otherwise(text)
    body = when(
        normalized.endswith("\n"), left(normalized, length(normalized) - 1)
    ).otherwise(normalized)
    return when(text != "", split(body, "\n")).otherwise(array().cast("array<string>"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``int``, ``bigint`` or ``float``; return null if malformed or out of range."""
    return when(text.rlike(NUMBER_TEXT[data_type]), text.try_cast(data_type))


def join_fields(columns: Sequence[str], null_as: str = "") -> Column:
    """Concatenate columns into a tab-separated line without quoting, escaping or trimming."""
    if set(null_as) & set("\t\r\n"):
        raise ValueError("the text for null must not hold a tab or a line end")
    return concat_ws(
        TAB, *[coalesce(col(c).cast("string"), lit(null_as)) for c in columns]
    )


def contains_delimiter(columns: Sequence[str]) -> Column:
    """Check whether any column contains a tab, CR or LF, which unquoted TSV cannot represent. Never null."""
    text = concat_ws("", *[col(c).cast("string") for c in columns])
    return text.contains(TAB) | text.contains("\r") | text.contains("\n")
