"""Phone number parsing and validation based on the mobile numbering plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, substring, when

NUMBER_LENGTH = 11
SEGMENT_LENGTH = 7

# The first three digits of each carrier's mobile numbers.
CARRIER_PREFIXES = {
    "a": "133 153 177 180 181 189".split(),
    "b": "130 131 132 155 156 176 185 186".split(),
    "c": "134 135 136 137 138 139 150 151 152 157 158 159 178 182 183 184 187 188".split(),
    "other": ["170"],
}
MOBILE_PREFIXES = sorted(
    prefix for prefixes in CARRIER_PREFIXES.values() for prefix in prefixes
)

# Matches 11 digits starting with 1, delimited by non-digits and preceded by at least two characters.
_PHONE_NUMBER_PATTERN = r"(?s).[^0-9]1[0-9]{10}[^0-9]"


def strip_dial_prefix(raw_number: Column) -> Column:
    """Strip any dialling prefix by keeping the last ``NUMBER_LENGTH`` characters."""
    return substring(raw_number, -NUMBER_LENGTH, NUMBER_LENGTH)


def has_min_length(raw_number: Column) -> Column:
    return length(raw_number) >= NUMBER_LENGTH


def is_mobile(number: Column) -> Column:
    """Check whether a number, already stripped of its dialling prefix, is full length and has a known carrier prefix."""
    return has_min_length(number) & substring(number, 1, 3).isin(MOBILE_PREFIXES)


def carrier_of(number: Column) -> Column:
    prefix = substring(number, 1, 3)
    return coalesce(
        *(
            when(prefix.isin(prefixes), carrier)
            for carrier, prefixes in CARRIER_PREFIXES.items()
        )
    )


def number_segment(number: Column) -> Column:
    """Return the number segment: the leading digits, which are allocated per city."""
    return substring(number, 1, SEGMENT_LENGTH)


def exposes_number(text: Column) -> Column:
    """Check whether ``text`` contains a substring that matches the mobile number pattern."""
    return text.rlike(_PHONE_NUMBER_PATTERN)
