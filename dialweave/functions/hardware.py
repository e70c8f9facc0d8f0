"""Extraction and normalization of MAC addresses in URLs, referrers and cookies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, translate

# Separators allowed between the six octets of a MAC address.
STANDARD_SEPARATORS = ":-"
TRACKER_SEPARATORS = ":,-"


def _mac_pattern(separators: str) -> str:
    return f"(?:[0-9A-Fa-f]{{2}}[{separators}]){{5}}[0-9A-Fa-f]{{2}}"


def has_mac(text: Column, separators: str = STANDARD_SEPARATORS) -> Column:
    """Check whether ``text`` contains a MAC address that starts after the first character."""
    return text.rlike(f"(?s).{_mac_pattern(separators)}")


def last_mac(text: Column, separators: str = STANDARD_SEPARATORS) -> Column:
    """Extract the last MAC address without normalizing it. Return null if none starts after the first character."""
    return nullif(
        regexp_extract(text, rf"(?s)\A.+({_mac_pattern(separators)})", 1), lit("")
    )


def canonical_mac(mac: Column) -> Column:
    """Normalize a MAC address to 12 lowercase hex digits."""
    return translate(mac, "ABCDEF" + TRACKER_SEPARATORS, "abcdef")
