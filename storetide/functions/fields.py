r"""Strict validation and parsing of the log's string fields. Nothing is trimmed, and invalid values never raise.

The patterns end in ``\z`` because ``$`` would accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from storetide.functions import as_column


def is_filled(text: Column | str) -> Column:
    """Check for a non-null, non-empty string. Like all predicates here, it is never null and is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(rf"\A{pattern}\z")


def is_epoch(text: Column | str) -> Column:
    """Check for epoch seconds: 1 to 10 ASCII digits, which excludes epoch milliseconds and date strings."""
    return is_full_match(text, "[0-9]{1,10}")


def is_distance(text: Column | str) -> Column:
    """Check for a valid distance: 1 to 9 ASCII digits. Probes report -1 when the measurement fails."""
    return is_full_match(text, "[0-9]{1,9}")


def whole_number(text: Column | str) -> Column:
    """Parse 1 to 9 ASCII digits with an optional minus sign as an int; return null for anything else."""
    return when(is_full_match(text, "-?[0-9]{1,9}"), as_column(text).try_cast("int"))


def is_sighting() -> Column:
    """Check whether a log record has a non-empty ``mac`` and a valid ``seen_time``."""
    return is_filled("mac") & is_epoch("seen_time")
