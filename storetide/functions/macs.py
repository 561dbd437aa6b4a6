"""MAC address normalisation and classification."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, regexp_replace, substring, when

from storetide.functions.fields import is_full_match

# Reported by phones that hide their MAC address, so it does not identify a single device.
PLACEHOLDER_MAC = "02:00:00:00:00:00"

# Values of the second hex digit that have the "locally administered" bit set.
_LOCALLY_ADMINISTERED_DIGITS = "2367abef"


def is_canonical(mac: Column | str) -> Column:
    """Check whether a MAC address is six colon-separated pairs of lowercase hex digits."""
    return is_full_match(mac, "[0-9a-f]{2}(?::[0-9a-f]{2}){5}")


def hex_digits(mac: Column | str) -> Column:
    """Strip separators from a MAC address and lowercase it; return null unless the result is 12 hex digits."""
    digits = regexp_replace(mac, "[ :-]", "")
    return when(is_full_match(digits, "[0-9a-fA-F]{12}"), lower(digits))


def with_colons(digits: Column | str) -> Column:
    """Format 12 hex digits as six colon-separated pairs."""
    return concat_ws(":", *(substring(digits, start, 2) for start in range(1, 12, 2)))


def mac_kind(mac: Column | str) -> Column:
    """Classify a MAC address as 'private' (randomised), 'factory' (vendor-assigned) or 'invalid'."""
    return (
        when(~is_full_match(mac, "[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}"), "invalid")
        .when(
            lit(_LOCALLY_ADMINISTERED_DIGITS).contains(lower(substring(mac, 2, 1))),
            "private",
        )
        .otherwise("factory")
    )
