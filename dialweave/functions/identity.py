"""ID number parsing: area code (6 digits), birth date (8), serial (3) and an ISO 7064 MOD 11-2 check character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring, translate, when

from dialweave.functions.times import parse_compact_date

ID_NUMBER_LENGTH = 18
AREA_CODE_LENGTH = 6

# The weight of each of the first 17 digits, and the check character for each remainder modulo 11.
DIGIT_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
CHECK_CHARACTERS = "10X98765432"


def expected_check(key: Column) -> Column:
    """Compute the expected check character. Return null if ``key`` does not start with 17 digits."""
    weighted_sum = sum(
        (F.ascii(substring(key, position, 1)) - ord("0")) * weight
        for position, weight in enumerate(DIGIT_WEIGHTS, start=1)
    )
    return when(
        key.rlike(r"\A[0-9]{17}"),
        substring(lit(CHECK_CHARACTERS), weighted_sum % 11 + 1, 1),
    )


def extract_check_character(key: Column) -> Column:
    return translate(substring(key, ID_NUMBER_LENGTH, 1), "x", "X")


def area_code(key: Column) -> Column:
    return substring(key, 1, AREA_CODE_LENGTH)


def birth_date(key: Column) -> Column:
    return parse_compact_date(substring(key, AREA_CODE_LENGTH + 1, 8))
