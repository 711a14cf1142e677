"""Schemas (field order and types) for the headerless, unquoted TSV files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Layout:
    """Schema of one TSV record type.

    Attributes:
        types: Field names, in file order, mapped to ``string``, ``int``, ``bigint`` or ``float``.
        optional: Nullable numeric fields. An empty value is parsed as null.
        exact: If true, lines with extra fields are invalid. Otherwise extra fields are ignored.
    """

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    exact: bool = False

    @classmethod
    def of(cls, fields: str, optional: tuple[str, ...] = ()) -> "Layout":
        """Build a layout from a DDL string such as ``"word string, n bigint"``."""
        return cls(dict(field.split() for field in fields.split(",")), optional)

    @property
    def names(self) -> list[str]:
        """The field names in file order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def up_to(self, last_field: str) -> "Layout":
        """Return a layout with only the fields up to and including ``last_field``."""
        selected_names = self.names[: self.names.index(last_field) + 1]
        return replace(self, types={name: self.types[name] for name in selected_names})


LOG = Layout.of(
    "id string, advertiser_id string, duration string, ad_position string, area_id string,"
    " terminal_id string, view_type int, device_id string, log_date string",
    optional=("view_type",),
)
EXACT_LOG = replace(LOG, exact=True)
TERMINAL_LOG = LOG.up_to("view_type")

DAILY_REPORT = Layout.of("log_date string, pv bigint, click bigint, click_rate float")
TERMINAL_REPORT = Layout.of("terminal_type string, pv bigint, click bigint")
PERIOD_REPORT = Layout.of(
    "advertiser_id string, pv bigint, click bigint, click_rate float, user_count bigint, day_count bigint"
)
WORD_COUNTS = Layout.of("word string, n bigint")

AREA_TRAFFIC = Layout.of("log_date string, area_id string, pv bigint, click bigint")
AREA_USERS = Layout.of("log_date string, area_id string, user_count bigint")
AREA_REPORT = Layout.of(
    "log_date string, area_id string, pv bigint, click bigint, user_count bigint"
)
NAMED_REPORT = Layout.of(
    "log_date string, area_name string, pv bigint, click bigint, user_count bigint"
)
WIDE_RANKING = Layout.of(
    "log_date string, area_name string, pv bigint, top_click bigint, user_count bigint,"
    " key_pv bigint, click bigint"
)

# Feed files whose base name has this prefix contain user counts; all others contain traffic.
USER_FILE_PREFIX = "sum_user_count"
# Flags that identify each row's source feed after the two feeds are combined.
USER_FLAG = "1"
TRAFFIC_FLAG = "2"
# Placeholder for a missing name in reports.
MISSING_NAME = "null"
