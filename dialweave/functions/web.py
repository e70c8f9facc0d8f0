"""URL decoding and parsing. Malformed values return null or an empty string instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    split,
    try_url_decode,
    try_validate_utf8,
    unbase64,
    when,
)

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_HOST_PATTERN = (
    r"(?i)\A(?:https?://)?+"
    r"(?:[^/?#]*@)?+"
    r"([a-z0-9.-]*+)(?<!\.htm)(?<!\.html)"
    r"(?::[0-9]*+)?(?:[/?#]|\z)"
)


def base64_text(encoded: Column) -> Column:
    """Decode padded base64 to a UTF-8 string. Return null for invalid base64 or invalid UTF-8."""
    is_well_formed = (octet_length(encoded) % 4 == 0) & encoded.rlike(_BASE64_PATTERN)
    return try_validate_utf8(unbase64(when(is_well_formed, encoded)).cast("string"))


def encode_base64(text: Column) -> Column:
    """Base64-encode ``text``, removing the line breaks Spark inserts into long values. Inverse of ``base64_text``."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def _has_invalid_escape(text: Column) -> Column:
    return text.contains("%") & text.rlike(_INVALID_ESCAPE_PATTERN)


def percent_decode(text: Column) -> Column:
    """URL-decode ``text`` once, treating ``+`` as a space and escapes as UTF-8. Return null for an invalid escape."""
    is_unencoded = ~text.contains("%") & ~text.contains("+")
    return when(is_unencoded, text).when(
        ~_has_invalid_escape(text), try_url_decode(text)
    )


def split_host(url: Column) -> Column:
    """Return the third ``/``-separated segment (the host, including any port), or null if there is none."""
    return get(split(url, "/", 4), 2)


def parsed_host(url: Column) -> Column:
    """Extract the hostname from a URL with or without a scheme.

    Return an empty string if the URL is null or malformed, or has an HTML file name in place of the host.
    """
    is_well_formed = ~url.contains(" ") & ~_has_invalid_escape(url)
    return when(is_well_formed, regexp_extract(url, _HOST_PATTERN, 1)).otherwise("")


def parameter_value(url: Column, name: str) -> Column:
    """Extract the raw parameter value between the first ``name=`` and the next ``&``.

    Return null if the value is missing or empty, or if the parameter also appears with an empty value: such requests
    come from clients that are not signed in.
    """
    value = nullif(regexp_extract(url, f"{re.escape(name)}=([^&]*)", 1), lit(""))
    return when(~url.contains(f"{name}=&"), value)
