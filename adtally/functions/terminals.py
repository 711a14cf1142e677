"""Terminal classes: the type of device or platform on which an ad was shown."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, get, lit, when

TerminalClasses = Mapping[str, Sequence[str]]

# Terminal ids by class: Mobile (phones, tablets, mobile web), PC (computers) and WeChat (mini programs,
# official accounts). A class's slot is its index; unknown ids use the index after the last class.
TERMINAL_CLASSES: TerminalClasses = {
    "Mobile": ("1.1", "1.2", "2.1", "2.2", "4.1"),
    "PC": ("3.1",),
    "WeChat": ("5.1", "6.1"),
}


def terminal_slot(classes: TerminalClasses = TERMINAL_CLASSES) -> Column:
    """Map ``terminal_id`` to its slot by exact string match: ``1.10`` does not match ``1.1``."""
    slot_cases = [
        when(col("terminal_id").isin(list(terminal_ids)), slot)
        for slot, terminal_ids in enumerate(classes.values())
    ]
    return coalesce(*slot_cases, lit(len(classes)))


def slot_label(slot: Column, classes: TerminalClasses = TERMINAL_CLASSES) -> Column:
    """Return the class name for a slot, or null for the unknown-terminal slot."""
    return get(lit(list(classes)).cast("array<string>"), slot)


def slot_bit(classes: TerminalClasses = TERMINAL_CLASSES) -> Column:
    """Encode the row's slot as a bitmask so that a group's slots can be aggregated with ``bit_or``."""
    return call_function("shiftleft", lit(1).cast("bigint"), terminal_slot(classes))
