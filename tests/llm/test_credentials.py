import hashlib
import random
import re

import pytest

from dialweave.llm import queries
from dialweave.llm.credentials.linking import compute_linked_flags, find_parts
from dialweave.llm.credentials.rules import RULES, SECRET, Rule
from dialweave.llm.credentials.scan import find_secrets, redact_secrets
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, tables_folder

# All keys, passwords, users and hosts in this file are fake test data.
ACCESS_KEY = "AKIA" + "MADEUP23" * 2
HIGH_ENTROPY_TOKEN = "q7Lw2Xn9Rb4Kt1Vz8Mj3Hs6Yp0Gu5NxT"

# Each input text with its expected findings, as (kind, matched text) pairs.
CASES = [
    ('é😀 Api_Key\' = "abc.def" x', [("assign", "Api_Key' = \"abc.def")]),
    ("token=short", []),
    ("token=token: abcdefgh", []),
    ("to\u212aen=abcdefgh paſſword=abcdefgh", []),
    (f"x{ACCESS_KEY}9 {ACCESS_KEY[:-1]}", [("access", ACCESS_KEY + "9")]),
    (f"{'a1' * 12} {'b' * 23} {'C' * 30}", [("hex", "a1" * 12)]),
    (f"secret:{'0f' * 13}", [("assign", f"secret:{'0f' * 13}"), ("hex", "0f" * 13)]),
    (HIGH_ENTROPY_TOKEN, []),
    (
        f"{ACCESS_KEY} goes with {HIGH_ENTROPY_TOKEN}",
        [("access", ACCESS_KEY), ("random", HIGH_ENTROPY_TOKEN)],
    ),
    (
        f"{HIGH_ENTROPY_TOKEN}\n{ACCESS_KEY}",
        [("random", HIGH_ENTROPY_TOKEN), ("access", ACCESS_KEY)],
    ),
    (
        f"{ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}",
        [("access", ACCESS_KEY), ("random", HIGH_ENTROPY_TOKEN)],
    ),
    (f"{ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}", [("access", ACCESS_KEY)]),
    (f"{ACCESS_KEY}\n \n{HIGH_ENTROPY_TOKEN}", [("access", ACCESS_KEY)]),
    (f"{ACCESS_KEY} AbstractSingletonProxyFactory2Bean", [("access", ACCESS_KEY)]),
    (f"see https://video.example/watch?v={HIGH_ENTROPY_TOKEN}", []),
    ("user=ann host=db.example", []),
    ("pwd=x1!z", []),
    ("DB_USER=ann\nDB_PWD=x1!z", [("user", "_USER=ann"), ("password", "_PWD=x1!z")]),
    (
        "Server=db.example;Pwd=x1!z;",
        [("host", "Server=db.example"), ("password", "Pwd=x1!z")],
    ),
    ("[one]\nuser=ann\n[two]\npwd=x1!z", []),
    ("user=ann pwd=${PWD} pass=**** pwd=changeme", []),
    (
        "db://ann:x1!z@db.example:5432/app",
        [
            ("url_user", "ann"),
            ("url_password", "x1!z"),
            ("url_host", "db.example:5432"),
        ],
    ),
    ("db://ann:<password>@db.example/app", []),
]


def reference_strong_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [
            match.span()
            for match in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }


@pytest.fixture(scope="module")
def findings(spark):
    scanned_df = find_secrets(
        make_documents_df(spark, [(0, text) for text, _ in CASES])
    )
    return {row.text: row.findings for row in scanned_df.collect()}


def test_query_matches_reference_regexes(spark):
    expected = []
    for row in corpus.read_sample_rows("documents", "sf0.01"):
        spans_by_kind = reference_strong_findings(row["text"])
        spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                row["doc_id"],
                *map(len, spans_by_kind.values()),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    rows = collect_sorted(queries.secret_findings(spark, tables_folder("sf0.01")))
    assert [row[:5] for row in rows] == [row[:5] for row in sort_rows(expected)]
    for (*_, spans), (*_, strong_spans) in zip(rows, sort_rows(expected)):
        assert set(strong_spans.split(",")) <= set(spans.split(","))
    assert any(row[5] for row in rows)


@pytest.mark.parametrize(("text", "expected"), CASES)
def test_candidates_are_reported_only_near_complementary_part(findings, text, expected):
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in findings[text]
    ] == expected


def test_sets_linked_flag_on_strong_findings(findings):
    assert [
        finding.linked
        for finding in findings[f"{ACCESS_KEY} goes with {HIGH_ENTROPY_TOKEN}"]
    ] == [True, True]
    assert [
        finding.linked for finding in findings[f"{ACCESS_KEY}\n \n{HIGH_ENTROPY_TOKEN}"]
    ] == [False]


def test_edge_case_rows_have_no_findings_and_are_unchanged(spark):
    docs_df = with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = redact_secrets(find_secrets(docs_df)).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(EDGE_CASE_DOCUMENTS)
    assert not any(row.findings or row.redacted for row in rows)
    corpus.assert_colliding_columns_preserved(rows)
    assert redact_secrets(find_secrets(make_documents_df(spark, []))).collect() == []


def test_fully_scans_long_texts_and_texts_with_many_matches(spark):
    texts = [
        f"{generate_text(1, 50_000)} {ACCESS_KEY}",
        "user=ann pwd=x1!z " * 20_000,
        "a://b" * 50_000,
        "token" + " " * 300_000,
    ]
    counts_df = find_secrets(make_documents_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(findings)"
    )
    assert collect_sorted(counts_df) == [(0, 1), (1, 40_000), (2, 0), (3, 0)]


def test_redaction_masks_all_findings_and_merges_overlaps(spark):
    redacted_df = redact_secrets(
        make_documents_df(spark, [(i, text, text) for i, (text, _) in enumerate(CASES)])
    )
    rows = {row.source: row for row in find_secrets(redacted_df).collect()}
    assert all(
        rows[text].redacted == bool(expected) and not rows[text].findings
        for text, expected in CASES
    )
    assert rows[f"secret:{'0f' * 13}"].text == "[REDACTED]"
    assert (
        rows["db://ann:x1!z@db.example:5432/app"].text
        == "db://[REDACTED]:[REDACTED]@[REDACTED]/app"
    )


def test_redaction_masks_entire_value(spark):
    assignments = [
        "password=abcdef!Tail#99",
        'token: "abcdef and \\" more"',
        "secret='abcdef&x",
        "passwd=abcdef;é",
    ]
    redacted_df = redact_secrets(
        make_documents_df(
            spark, [(1, f"before {assignment} after") for assignment in assignments]
        )
    )
    assert {row.text for row in redacted_df.collect()} == {"before [REDACTED] after"}


def test_linking_matches_brute_force():
    def accepts_role(rule, other):
        return other.role in rule.needs if rule.needs else other.role != rule.role

    def is_linked(text, left, right):
        is_near = (
            0 <= right.start - left.end <= 30
            and "\n\n" not in text[left.start : right.start]
        )
        return (
            is_near
            and accepts_role(left.rule, right.rule)
            and accepts_role(right.rule, left.rule)
        )

    fragments = [
        ACCESS_KEY,
        HIGH_ENTROPY_TOKEN,
        "user=ann",
        "pwd=x1!z",
        "host=db.example",
        "token=abcdefgh",
        "\n\n",
        generate_text(1, 5),
        ".",
    ]
    for seed in range(200):
        text = " ".join(random.Random(seed).choices(fragments, k=20))
        parts = find_parts(text, RULES)
        expected = [
            any(
                is_linked(text, part, other) or is_linked(text, other, part)
                for other in parts
            )
            for part in parts
        ]
        assert compute_linked_flags(text, parts, 30) == expected


def test_custom_rules_replace_defaults(spark):
    scanned_df = find_secrets(
        make_documents_df(spark, [(1, f"pin 1234 {ACCESS_KEY}")]),
        [Rule("pin", SECRET, r"pin (?P<part>\d{4})")],
    )
    assert [tuple(finding) for finding in scanned_df.first().findings] == [
        ("pin", "secret", 4, 8, False)
    ]
