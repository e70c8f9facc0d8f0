"""Small corpora for testing the training-data operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import tables_folder

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "id",
    "key",
    "data",
    "node",
    "content",
    "count",
    "place",
    "pool",
    "cell",
    "draw",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words in ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


# Null, empty, blank and very long texts; a duplicate row; an id with two texts; and a null in every column.
EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "books"),
    (5, generate_text(1, 40_000), "web"),
    (6, generate_text(2, 60), "books"),
    (6, generate_text(2, 60), "books"),
    (7, generate_text(2, 60).upper(), None),
    (8, "Ünï\u00a0çode \U0001f600 字字 \x00\x1c\x85 ΟΔΟΣ e\u0301 \u0301x", "Émile"),
    (9, generate_text(3, 30), "web"),
    (9, generate_text(4, 30), "web"),
    (-10, generate_text(5, 25), ""),
    (None, generate_text(6, 45), "web"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{tables_folder(scale)}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER_ASCII))


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
