"""Salted hashes that pseudonymize phone numbers and ID numbers while keeping them usable as join keys."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, md5, sha1, sha2, when


def _sm3(data: Column) -> Column:
    """Return the SM3 digest as uppercase hex. Spark has no built-in SM3, so this calls OpenSSL in an Arrow UDF."""

    @arrow_udf("string")
    def sm3(values: pa.Array) -> pa.Array:
        digests = [
            None if raw is None else hashlib.new("sm3", raw).hexdigest().upper()
            for raw in values.to_pylist()
        ]
        return pa.array(digests, pa.string())

    return sm3(data)


ALGORITHMS = {
    "md5": md5,
    "sha1": sha1,
    "sha224": lambda data: sha2(data, 224),
    "sha256": lambda data: sha2(data, 256),
    "sha384": lambda data: sha2(data, 384),
    "sha512": lambda data: sha2(data, 512),
    "sm3": _sm3,
}


def salted_digest(value: Column, algorithm: str, salt: str) -> Column:
    """Return the hex digest of ``salt`` followed by ``value``. Empty values become null so they never match in joins."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"unknown digest algorithm {algorithm!r}; choose from {', '.join(ALGORITHMS)}"
        )
    return ALGORITHMS[algorithm](
        when(value != "", concat(lit(salt), value)).cast("binary")
    )
