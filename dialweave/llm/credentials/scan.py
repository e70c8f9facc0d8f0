"""Detect and redact credentials in a corpus. Scopes never span documents, so no shuffle is needed."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from dialweave.llm.common.batches import apply_text_udf
from dialweave.llm.credentials.linking import Part, compute_linked_flags, find_parts
from dialweave.llm.credentials.rules import RULES, Rule

# Maximum number of characters between two linked credential parts.
MAX_LINK_DISTANCE = 200

# An assigned value extends to its closing quote, or otherwise to the next whitespace.
_ASSIGNMENT_VALUE_PATTERN = re.compile(
    r"""[^:=]*[:=][ \t]*(?:(["'])(?:\\.|(?!\1)[^\\\n])*+\1|\S*)"""
)
_FINDINGS_SCHEMA = "array<struct<kind: string, role: string, start: bigint, end: bigint, linked: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "linked": pa.bool_(),
    }
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``findings`` column listing every strong match and every candidate linked to a complementary part.

    Each finding has a ``kind``, a ``role``, ``start`` and ``end`` offsets in code points (end exclusive), and a
    ``linked`` flag that is set if it has a complementary part. Findings are sorted by start offset, then by the order
    of ``rules``. Null or empty texts have no findings. Duplicate rows are scanned independently, and empty input
    returns no rows. Each text is scanned whole, so task memory must be many times the size of the text.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        finding_lists = (
            [
                (part.rule.kind, part.rule.role, part.start, part.end, linked)
                for part, linked in findings
            ]
            for findings in _iter_findings(texts, rules, max_distance)
        )
        return pa.array(finding_lists, pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        "findings", apply_text_udf(docs, text_column, scan_batch, _FINDINGS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    *,
    mask: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span of overlapping findings with ``mask`` and add a boolean ``redacted`` column.

    An assignment is masked to the end of its value, even if the finding stops early at a character the rule does not
    match. Texts without findings, including nulls, are returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _iter_findings(texts, rules, max_distance))
        masked = (
            _mask_findings(text.as_py(), findings, mask) if findings else None
            for text, findings in scanned
        )
        return pa.array(masked, pa.string())

    masked_df = docs.withColumn(
        "redacted", apply_text_udf(docs, text_column, redact_batch, "string")
    )
    return masked_df.withColumns(
        {
            text_column: coalesce("redacted", text_column),
            "redacted": isnotnull("redacted"),
        }
    )


def _iter_findings(
    texts: pa.Array, rules: Sequence[Rule], max_distance: int
) -> Iterator[list[tuple[Part, bool]]]:
    """Yield the findings for each text. A fast RE2 prefilter selects which rules to run for match offsets."""
    match_matrix = np.array(
        [pc.match_substring_regex(texts, rule.pattern) for rule in rules], bool
    ).T
    for scalar, rule_matches in zip(texts, match_matrix.tolist()):
        text = scalar.as_py() if any(rule_matches) else ""
        parts = find_parts(text, compress(rules, rule_matches))
        flagged_parts = zip(parts, compute_linked_flags(text, parts, max_distance))
        yield [
            (part, linked)
            for part, linked in flagged_parts
            if linked or not part.rule.needs
        ]


def _mask_findings(text: str, findings: list[tuple[Part, bool]], mask: str) -> str:
    segments, cursor = [], 0
    for part, _ in findings:
        if part.start > cursor or not segments:
            segments.append(text[cursor : part.start])
        if part.end > cursor:
            cursor = (
                max(part.end, _ASSIGNMENT_VALUE_PATTERN.match(text, part.start).end())
                if part.rule.is_setting
                else part.end
            )
    return mask.join([*segments, text[cursor:]])
