"""String helpers for delimited fields, counts, keys and paths."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    format_string,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

# Sentinel value that the network probes write for an unknown subscriber or login.
UNKNOWN_USER = "none"

# Escape sequences for characters that would corrupt a line of text output. The backslash must come first.
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# ASCII control characters 0x00-0x1F and the space.
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Matches a delimiter regex that is a single literal character, escaped or not.
_LITERAL_DELIMITER_PATTERN = re.compile(r"[^.$|()\[\]{}^?*+\\]|\\[^A-Za-z0-9]")


def split_fields(line: Column, delimiter: str = "\t") -> Column:
    """Split ``line`` into fields, dropping trailing empty fields. An empty line yields an empty array."""
    if _LITERAL_DELIMITER_PATTERN.fullmatch(delimiter):
        character = delimiter[-1]
        trimmed = when(line.endswith(character), rtrim(line, lit(character))).otherwise(
            line
        )
    else:
        trimmed = regexp_replace(line, rf"(?:{delimiter})++\z", "")
    return when(trimmed == "", array().cast("array<string>")).otherwise(
        split(trimmed, delimiter)
    )


def field_at(fields: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or null if out of range. Negative positions count from the end."""
    return try_element_at(fields, lit(position))


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as a bigint. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))


def parse_sum(text: Column) -> Column:
    """Parse ASCII digits as a bigint. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def escape_text(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks in ``text``. Use ``unescape_text`` to reverse this."""
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def unescape_text(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    return array_join(
        transform(split(text, re.escape(_ESCAPES["\\"])), unescape_segment), "\\"
    )


def is_non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def is_known_user(user: Column) -> Column:
    return is_non_empty(user) & (user != UNKNOWN_USER)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters from ``text``."""
    return btrim(text, lit(_TRIM_CHARS))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad ``number`` with zeros to ``width``. Longer numbers are not truncated."""
    return format_string(f"%0{width}d", number)


def folder_of(path: Column) -> Column:
    """Return the part of ``path`` before the last ``/``, or an empty string for a bare file name."""
    return left(path, length(path) - length(extract_file_name(path)) - 1)


def extract_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_name_of(path: Column) -> Column:
    """Return the name of the parent directory, or null for a bare file name."""
    return when(
        path.contains("/"), substring_index(substring_index(path, "/", -2), "/", 1)
    )
