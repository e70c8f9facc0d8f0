"""Shared test helpers. All numbers, names and keys generated by the tests are synthetic."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from dialweave.operators.skew import HOT_KEY_ROWS_SETTING

# Force small inputs through the large-data code paths: no broadcast joins, and a low hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "4",
}


def tables_folder(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(folder: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing non-float values before floats."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert (
        expected
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert (
        result_df.columns == columns
    ), f"got columns {result_df.columns}, expected {columns}"
    assert_same_rows(collect_sorted(result_df), expected)


def write_lines(path: Path, lines: Sequence[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def append(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content)


def delete_last_commit(output_folder: str) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    commits_folder = Path(output_folder, "_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_folder.glob("[0-9]*"))
    for path in (
        commits_folder / str(last_batch_id),
        commits_folder / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def iter_plan_nodes(executed_df: DataFrame) -> Iterator:
    """Yield the physical plan nodes of a DataFrame that has already been collected."""
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def sum_plan_metric(executed_df: DataFrame, name: str) -> int:
    return sum(
        node.metrics().apply(name).value()
        for node in iter_plan_nodes(executed_df)
        if node.metrics().contains(name)
    )


def list_part_files(folder: str | Path) -> list[Path]:
    return sorted(path for path in Path(folder).rglob("part-*") if path.is_file())


def read_text_rows(folder: str | Path) -> list[tuple[str, ...]]:
    """Read tab-separated output as tuples of fields, in part-file order."""
    lines = (
        line
        for path in list_part_files(folder)
        for line in path.read_bytes().decode().split("\n")[:-1]
    )
    return [tuple(line.split("\t")) for line in lines]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
