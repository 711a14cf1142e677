"""Date arithmetic for log dates, which are unvalidated ``yyyyMMdd`` strings."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    replace,
    unix_date,
    when,
)

EPOCH = date(1970, 1, 1)
WEEK_DAYS = 7
UNDATED = "undated"


def to_epoch_day(column: str | Column) -> Column:
    """Return days since 1970-01-01, or null if the value is not a valid eight-digit date."""
    date_str = col(column) if isinstance(column, str) else column
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), unix_date(iso_date.try_cast("date"))
    )


def from_epoch_day(epoch_day: str | Column) -> Column:
    """Format an epoch day column as ``yyyyMMdd``, independent of the session time zone."""
    return replace(date_from_unix_date(epoch_day).cast("string"), lit("-"), lit(""))


def date_partition_value(column: str | Column) -> Column:
    """Return the partition value for a date: the date itself if valid, otherwise ``undated``.

    Malformed dates can be arbitrary strings of any length, so they are unsafe as directory names.
    """
    date_str = col(column) if isinstance(column, str) else column
    return when(to_epoch_day(date_str).isNotNull(), date_str).otherwise(UNDATED)


def parse_day(date_str: str) -> int:
    """Parse a ``yyyyMMdd`` string into an epoch day. Raises ``ValueError`` if it is invalid."""
    if len(date_str) != 8:
        raise ValueError(f"{date_str!r} is not a date written as yyyyMMdd")
    return (datetime.strptime(date_str, "%Y%m%d").date() - EPOCH).days


def format_day(epoch_day: int) -> str:
    """Format an epoch day as a ``yyyyMMdd`` string."""
    return (EPOCH + timedelta(epoch_day)).isoformat().replace("-", "")
