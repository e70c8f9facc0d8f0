"""Store customer records in a wide-column table that keeps one version per cell."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    translate,
    when,
)

from dialweave.functions.text import is_non_empty, strip_padding
from dialweave.settings import KeySpread
from dialweave.sinks.bucketed_table import BucketedTable

# Maps each table column to its source field in the customer record.
COLUMNS = {
    "name": "name",
    "age": "age",
    "number": "number",
    "flag": "remove_flag",
    "opened": "opened",
}
HIT, NO_CELL, NO_ROW = "hit", "no_cell", "no_row"


def row_key(identity: Column) -> Column:
    """Strip padding from an identity key and lowercase its ASCII letters."""
    return translate(
        strip_padding(identity), string.ascii_uppercase, string.ascii_lowercase
    )


def open_cell_table(
    spark: SparkSession, path: str, spread: KeySpread = KeySpread()
) -> BucketedTable:
    """Open the cell table. Each cell keeps the ``value`` with the highest ``line_id``, regardless of load order."""

    def get_latest_cells(df: DataFrame) -> DataFrame:
        return df.groupBy("row_key").agg(
            *(F.max(column).alias(column) for column in COLUMNS)
        )

    return BucketedTable(spark, path, get_latest_cells, spread)


def to_cells(customers: DataFrame) -> DataFrame:
    """Convert complete records to cell updates. Empty fields are skipped and do not overwrite existing values."""
    cells = (
        when(
            is_non_empty(col(field)), struct("line_id", col(field).alias("value"))
        ).alias(column)
        for column, field in COLUMNS.items()
    )
    updates = customers.filter("complete").select(
        row_key(col("identity")).alias("row_key"), *cells
    )
    return updates.dropna(how="all", subset=list(COLUMNS))


def look_up_cells(
    identities: DataFrame, table: BucketedTable, value_columns: Sequence[str]
) -> DataFrame:
    """Look up each ``value_column`` for each distinct ``lookup_key`` in the single-column ``identities``.

    ``outcome`` indicates a hit, a missing cell or a missing row. ``cell_value`` is empty for the last two.
    """
    if unknown_columns := [column for column in value_columns if column not in COLUMNS]:
        raise ValueError(
            f"the table has no column {', '.join(unknown_columns)}; choose from {', '.join(COLUMNS)}"
        )
    keys = (
        identities.select(row_key(identities[0]).alias("lookup_key"))
        .dropna()
        .distinct()
    )
    cells = when(
        isnotnull("row_key"), array(*(col(column)["value"] for column in value_columns))
    )
    results = table.answer(keys, "lookup_key", "left").select(
        "lookup_key", cells.alias("cells")
    )
    value = get("cells", "place")
    return results.select(
        "*", posexplode(lit(list(value_columns))).alias("place", "value_column")
    ).select(
        "lookup_key",
        "value_column",
        when(value.isNotNull(), HIT)
        .when(col("cells").isNotNull(), NO_CELL)
        .otherwise(NO_ROW)
        .alias("outcome"),
        coalesce(value, lit("")).alias("cell_value"),
    )
