"""Export the Parquet test tables as the equivalent raw text files, for use as job input."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from dialweave.sources.tables import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import run_sql, write_lines

# Each query returns a relative file path followed by the fields of one line, in read order.
_RAW_FILE_QUERIES = [
    """SELECT concat('calls/', folder_month, '/switch', record_id % 2, '/records'), * EXCLUDE folder_month
       FROM call_records""",
    "SELECT concat('visits/probe', visit_id % 2, '/', visit_id % 3), * FROM mobile_visits",
    "SELECT concat('puts/', put_id % 3, '/load'), put_id, row_key, written_at, cell_value FROM keyed_puts",
    "SELECT 'weights.txt', weight FROM degree_weights ORDER BY idx",
    "SELECT 'subjects.jsonl', line FROM subject_lines ORDER BY line_id",
    "SELECT list_name || '.txt', line FROM request_lines ORDER BY line_id",
    "SELECT 'codes/' || file_name, line FROM code_lines ORDER BY line_id",
    *(
        f"SELECT file_path, line FROM {source}_lines ORDER BY line_id"
        for source in ("broadband", "crm", "pair", "list")
    ),
]


def write_text_compatible_tables(source_folder: str, output_folder: Path) -> str:
    """Copy the tables, normalizing what text files cannot represent: mid-line nulls and a custom file order."""
    replace_clauses = {
        "mobile_visits": "REPLACE (coalesce(subscriber, '') AS subscriber)",
        "list_lines": "REPLACE (row_number() OVER (ORDER BY file_path, line_id) AS line_id)",
    }
    return write_tables(
        output_folder,
        {
            name: run_sql(
                source_folder, f"SELECT * {replace_clauses.get(name, '')} FROM {name}"
            )[1]
            for name in SCHEMAS
        },
    )


def write_raw_files(source_folder: str, output_folder: Path) -> None:
    """Write the tables as raw text files. Trailing null fields are omitted, producing truncated lines."""
    lines_by_path = defaultdict(list)
    for sql in _RAW_FILE_QUERIES:
        for path, *fields in run_sql(source_folder, sql)[1]:
            while fields[-1] is None:
                fields.pop()
            lines_by_path[path].append("\t".join(to_text_fields(fields)))
    for path, lines in lines_by_path.items():
        write_lines(output_folder / path, lines)
    logs_sql = "SELECT agent, file_name, list(body ORDER BY line_id) FROM gateway_log GROUP BY ALL"
    for agent, file_name, bodies in run_sql(source_folder, logs_sql)[1]:
        (output_folder / "logs" / agent).mkdir(parents=True, exist_ok=True)
        (output_folder / "logs" / agent / file_name).write_bytes(
            b"\n".join(bodies) + b"\n"
        )


def to_text_fields(values: tuple | list) -> tuple[str, ...]:
    return tuple("" if value is None else str(value) for value in values)
