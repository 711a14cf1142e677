"""Parse raw lines into typed rows and label invalid lines with a validation error.

*Lines* are rows with ``folder``, ``file_name`` and ``raw_line``. *Parsed lines* also have the fields
of a layout and a ``problem`` error code, which is null for a valid line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    raise_error,
    size,
    struct,
    when,
)

from adtally.functions.evaluation import evaluate_once
from adtally.functions.fields import parse_number, split_fields
from adtally.sources.layouts import (
    AREA_TRAFFIC,
    AREA_USERS,
    TRAFFIC_FLAG,
    USER_FILE_PREFIX,
    USER_FLAG,
    Layout,
)

INVALID_LINE_COLUMNS = ("folder", "file_name", "problem", "raw_line")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array. Each line is split only once, however many fields are referenced."""
    return lines.withColumn("fields", evaluate_once(split_fields(col("raw_line"))))


def field_value(layout: Layout, name: str) -> Column:
    """Parse one element of ``fields`` as its layout type, giving null if it is missing or malformed."""
    raw_value = get("fields", layout.names.index(name))
    data_type = layout.types[name]
    return raw_value if data_type == "string" else parse_number(raw_value, data_type)


def line_validation_error(layout: Layout) -> Column:
    """Return the first error in ``fields``: ``blank``, ``short``, ``bad_<field>`` or ``extra_fields``."""
    field_count = size("fields")
    expected_count = len(layout.names)
    is_blank = (field_count == 0) | ((field_count == 1) & (get("fields", 0) == ""))
    error = when(is_blank, "blank").when(field_count < expected_count, "short")
    for index, (name, data_type) in enumerate(layout.types.items()):
        if data_type == "string":
            continue
        is_malformed = field_value(layout, name).isNull()
        if name in layout.optional:
            is_malformed &= get("fields", index) != ""
        error = error.when(is_malformed, f"bad_{name}")
    return (
        error.when(field_count > expected_count, "extra_fields")
        if layout.exact
        else error
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed fields and the ``problem`` error code. No lines are dropped."""
    values = {name: field_value(layout, name) for name in layout.names}
    parsed = with_fields(lines).withColumns(
        {**values, "problem": line_validation_error(layout)}
    )
    return parsed.drop("fields")


def parse_area_feeds(lines: DataFrame, prefix: str = USER_FILE_PREFIX) -> DataFrame:
    """Parse lines as user counts if their file name starts with ``prefix``, otherwise as traffic.

    Adds ``log_date``, ``area_id``, ``pv``, ``click``, ``user_count``, ``flag`` and ``problem``.
    Measures that a line's feed does not provide are set to 0.
    """
    is_user_feed = col("file_name").startswith(prefix)

    def select_by_feed(
        user_value: Column | int | str, traffic_value: Column | int | str
    ) -> Column:
        return when(is_user_feed, user_value).otherwise(traffic_value)

    columns = {
        "log_date": field_value(AREA_TRAFFIC, "log_date"),
        "area_id": field_value(AREA_TRAFFIC, "area_id"),
        "pv": select_by_feed(0, field_value(AREA_TRAFFIC, "pv")),
        "click": select_by_feed(0, field_value(AREA_TRAFFIC, "click")),
        "user_count": select_by_feed(field_value(AREA_USERS, "user_count"), 0),
        "flag": select_by_feed(USER_FLAG, TRAFFIC_FLAG),
        "problem": select_by_feed(
            line_validation_error(AREA_USERS), line_validation_error(AREA_TRAFFIC)
        ),
    }
    return with_fields(lines).withColumns(columns).drop("fields")


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(isnull("problem"))


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the source location, error code and raw text of each line that failed validation."""
    return parsed.filter(isnotnull("problem")).select(*INVALID_LINE_COLUMNS)


def require_valid_lines(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from parsed lines, raising on the first invalid line when evaluated.

    The check runs inside the generator expression that produces the columns, so the optimizer cannot
    push a later filter or projection below it and hide an invalid line.
    """
    message = format_string("bad line in %s/%s (%s): %s", *INVALID_LINE_COLUMNS)
    validated_row = when(isnull("problem"), struct(*columns)).otherwise(
        raise_error(message)
    )
    return parsed.select(inline(array(validated_row)))
