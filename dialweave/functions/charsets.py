"""Charset decoding for raw log lines."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    is_valid_utf8,
    length,
    octet_length,
    upper,
    when,
)

# Common charsets that encode ASCII characters the same way as UTF-8.
_ASCII_COMPATIBLE_CHARSETS = (
    "GBK",
    "GB2312",
    "GB18030",
    "BIG5",
    "ISO-8859-1",
    "US-ASCII",
)


def decode_bytes(body: Column, charset: Column, errors: str = "strict") -> Column:
    """Decode ``body`` using any standard charset name (case-insensitive). Return null for an unknown charset.

    Invalid bytes produce a null result (``strict``), become U+FFFD (``replace``) or are skipped (``ignore``).

    ASCII and valid UTF-8, which cover nearly every line, are decoded in the JVM. The rest falls back to a Python UDF,
    because Spark needs session-wide legacy flags to decode most charsets or to tolerate invalid bytes.
    """

    @arrow_udf("string")
    def transcode(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        def try_decode(raw: bytes, charset_name: str) -> str | None:
            try:
                # Python skips the codec lookup when decoding empty input, so validate the charset name first.
                "".encode(charset_name)
                return raw.decode(charset_name, errors)
            except (LookupError, ValueError):
                return None

        rows = zip(bodies.to_pylist(), charsets.to_pylist())
        return pa.array(
            [None if None in row else try_decode(*row) for row in rows], pa.string()
        )

    text = body.cast("string")
    encoding = upper(charset)
    is_ascii = length(text) == octet_length(body)
    is_utf8 = is_valid_utf8(text) & (
        (encoding == "UTF-8") | (is_ascii & encoding.isin(*_ASCII_COMPATIBLE_CHARSETS))
    )
    return when(is_utf8, text).otherwise(
        transcode(when(~is_utf8, body), when(~is_utf8, charset))
    )
