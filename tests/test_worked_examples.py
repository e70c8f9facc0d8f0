"""Test queries on small inputs against hand-computed results. All numbers, accounts and keys are synthetic."""

import base64
import json
from datetime import datetime

import pytest

from dialweave.queries import QUERIES
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_sorted

A, B, C, D, E, S, V, W, X, Y, Z = (f"130000000{n:02d}" for n in range(11))
HUB_CONTACTS = [f"15000000{n:03d}" for n in range(101)]
OLD, NEW = 202401, 202402


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, expected, **tables):
        assert_same_rows(
            collect_sorted(QUERIES[name](spark, write_tables(tmp_path / name, tables))),
            expected,
        )

    return assert_query_result


def calls(month, contacts):
    return [
        (1, month, caller, callee, None, None)
        for caller, callees in contacts.items()
        for callee in callees
    ]


def with_line_ids(rows):
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def requests(*cases):
    return with_line_ids(
        [json.dumps({"tel": tel, "caseid": caseid})] for tel, caseid in cases
    )


def encode_referrer(account):
    return base64.b64encode(f"?uin={account}".encode()).decode()


def make_account_visits(users_by_account):
    return [
        (1, None, user, None, "sns.pic.example", None, encode_referrer(account), None)
        for account, users in users_by_account.items()
        for user in users
    ]


def customers(*records):
    return with_line_ids(
        (f"{source}/r", f"Ann\t30\t{number}\t{flag}\t2020\t{key}")
        for source, number, flag, key in records
    )


# The subject's historical contacts A to E have degrees 6, 2, 1, 100 and 101, so E is excluded as a hub.
HISTORICAL_CONTACTS = {
    S: [A, B, C, D, E],
    A: [V, W, X, Y, Z],
    B: [V],
    D: HUB_CONTACTS[:99],
    E: HUB_CONTACTS[:100],
}
# With these weights, A contributes 1/2 to a score, B 1/4 and D 1/8. C has weight 0 and contributes nothing.
WEIGHTS = [(1, 0.0), (2, 4.0), (6, 2.0), (100, 8.0), (101, 1.0)]
# V and W tie. Y and Z each share only two contacts with the subject, since Z's third is the excluded hub.
RECENT_CONTACTS = {V: [A, B, C], W: [A, B, C], X: [A, B, C, D], Y: [A, B], Z: [A, B, E]}
SIMILARITY_TABLES = {
    "call_records": calls(OLD, HISTORICAL_CONTACTS) + calls(NEW, RECENT_CONTACTS),
    "subject_lines": requests((S, "replaced"), (S, "case")),
    "degree_weights": WEIGHTS,
}


def test_similar_subjects(check):
    expected = [
        (S, X, "case", 4, 0.875, 0),
        (S, V, "case", 3, 0.75, 1),
        (S, W, "case", 3, 0.75, 2),
    ]
    check("similar_subjects", expected, **SIMILARITY_TABLES)


def test_similar_numbers_from_lists_handles_forty_digit_latest_period(check):
    pairs = [
        (owner, member)
        for owner in HISTORICAL_CONTACTS
        for member in HISTORICAL_CONTACTS[owner]
    ]
    lines = [
        ("lists/99/r", f"{owner}\t{member}:1|")
        for pair in pairs
        for owner, member in (pair, pair[::-1])
    ]
    lines += [
        (f"lists/1{'0' * 39}/r", f"{owner}\t{'|'.join(members)}")
        for owner, members in RECENT_CONTACTS.items()
    ]
    expected = [(S, f"{X}:4:0.88|{V}:3:0.75|{W}:3:0.75|")]
    check(
        "similar_numbers_from_lists",
        expected,
        list_lines=with_line_ids(lines),
        **SIMILARITY_TABLES,
    )


def test_similar_subject_precision(check):
    records = customers(
        ("a", S, 0, "0" * 18), ("a", X, 0, "0" * 18), ("a", V, 0, "1" * 18)
    )
    expected = [(0, 1, 1, 1, 1.0), (1, 1, 1, 0, 0.0), (2, 1, 0, 0, None)]
    check("similar_subject_precision", expected, crm_lines=records, **SIMILARITY_TABLES)


def test_subject_reach_report(check):
    # S reaches V to Z through A, and 99 of HUB_CONTACTS through D. The hub E reaches A to D through S.
    expected = [
        (S, "case", 5, 1, 104),
        (E, None, 101, 0, 4),
        ("unknown", "other", 0, 0, 0),
    ]
    request_lines = requests((S, "case"), (S, None), (E, None), ("unknown", "other"))
    check(
        "subject_reach_report",
        expected,
        call_records=calls(OLD, HISTORICAL_CONTACTS),
        subject_lines=request_lines,
    )


def test_shared_account_labels(check):
    visits = make_account_visits(
        {
            "first": [S] * 5 + [B, B, A, A],
            "over": [S] * 4 + HUB_CONTACTS[:100],
            "full": [S] * 3 + HUB_CONTACTS[1:100],
            "tie a": [S, S, C],
            "tie b": [S, S, A],
            "own": [S],
        }
    )
    expected = [
        (S, A, "case", 5, 0),
        (S, C, "case", 4, 1),
        (S, HUB_CONTACTS[1], "case", 3, 2),
    ]
    check(
        "shared_account_labels",
        expected,
        mobile_visits=visits,
        subject_lines=requests((S, "case")),
    )


def test_broadband_mobile_links(check):
    visits = make_account_visits(
        {
            "one": [A, A, A, B],
            "two": [A],
            "full": HUB_CONTACTS[:100],
            "over": HUB_CONTACTS,
        }
    )
    broadband_visits = [
        ("home", "one"),
        ("home", "one"),
        ("home", "two"),
        ("home", "two"),
        ("cafe", "full"),
        ("hotel", "over"),
    ]
    lines = with_line_ids(
        ("b/r", f"{login}|||{encode_referrer(account)}|http://sns.pic.example/")
        for login, account in broadband_visits
    )
    expected = [
        ("home", A, 2, 3),
        ("home", B, 1, 1),
        *(("cafe", user, 1, 1) for user in HUB_CONTACTS[:100]),
    ]
    check(
        "broadband_mobile_links", expected, mobile_visits=visits, broadband_lines=lines
    )


def test_contact_churn(check):
    records = calls(OLD, {A: [B, B, C, A]}) + calls(202405, {B: [A], D: [A]})
    expected = [
        (202405, A, 1, 1, 1),
        (202405, B, 1, 0, 0),
        (202405, C, 0, 0, 1),
        (202405, D, 0, 1, 0),
    ]
    check("contact_churn", expected, call_records=records)


def test_replaced_number_matches(check):
    # V and W tie as replacement numbers for S. X is less similar, and Z shares at most two contacts with any candidate.
    records = calls(OLD, {S: [A, B, C, D], Z: [A, B]}) + calls(
        NEW, {V: [A, B, C], W: [B, C, D], X: [A, B, C, E]}
    )
    check("replaced_number_matches", [(S, V, 3, 0.75)], call_records=records)


def test_degree_weight_fit(check):
    # S has degree 3, and one of its three contact pairs has a later call. A has degree 2, and its only pair has none.
    records = calls(OLD, {S: [A, B, C], A: [D]}) + calls(NEW, {A: [B]})
    expected_fits = {2: (1, 0, 3.0), 3: (3, 1, 2.5)}
    check(
        "degree_weight_fit",
        [(idx, *expected_fits.get(idx, (0, 0, 2.0))) for idx in range(41)],
        call_records=records,
    )


def test_call_record_data_quality_reports(check):
    call_time = datetime(2023, 12, 31)
    records = [
        (1, OLD, A, B, call_time, 5),
        (1, NEW, A, B, call_time, 5),
        (1, NEW, A, B, call_time, 6),
    ]
    records += [
        (2, NEW, "+8615400000001", "15400000002", None, 0),
        (3, NEW, "15400000001", "110", None, 0),
    ]
    check(
        "call_arrival_delays",
        [(OLD, 1, 1, 1.0), (NEW, 2, 2, 0.5), (NEW, None, 2, 0.5)],
        call_records=records,
    )
    check("resent_record_audit", [(1, 3, 2, OLD, NEW)], call_records=records)
    check("unlisted_prefix_report", [("154", 3, 2)], call_records=records)


def test_pair_symmetry_audit(check):
    lines = [
        "a\tb\t1",
        "a\tb\t2",
        "b\ta\t3",
        "a\tc\t4",
        "c\ta\t5",
        "d\ta\t6",
        "a\ta\t7",
        "a\te\tbad",
    ]
    expected = [("pairs/calls/1", "a", "c", 4, 5), ("pairs/calls/1", "a", "d", 0, 6)]
    check(
        "pair_symmetry_audit",
        expected,
        pair_lines=with_line_ids(("pairs/calls/1/r", line) for line in lines),
    )


def test_crm_number_conflicts(check):
    records = customers(
        ("a", A, 0, "k1"),
        ("a", A, 0, "k1"),
        ("b", A, 0, "k2"),
        ("a", B, 0, "k1"),
        ("a", B, 1, "k2"),
    )
    check("crm_number_conflicts", [(A, 2, 2, 3)], crm_lines=records)


def test_stored_graph_ranking(check):
    lines = with_line_ids(
        ("pairs/calls/1/r", f"{A}\t{fields}")
        for fields in (f"{B}\t2\t1", f"{C}\t9", f"{D}\t3\t5")
    )
    expected = [
        (A, C, 9, None, 3, 1, 3),
        (A, B, 3, 2, 3, 2, 2),
        (A, D, 3, 5, 3, 3, 1),
        (B, A, 1, 1, 1, 1, 1),
    ]
    check(
        "stored_graph_ranking",
        expected,
        pair_lines=lines,
        call_records=calls(OLD, {B: [A]}),
    )


def test_subject_archive_erasure(check):
    pairs = ["s\ta\t1", "a\ts", "a\tb\ts", "", "\tb"]
    lists = ["s\ta:1|", "a\ts:1|b:2||s|ss:3|s:4\ts:5", "a\ts:1|", "a", "a\tb:s|:1"]
    retained = [("pairs", 2, "a\tb\ts", 0), ("pairs", 3, "", 0), ("pairs", 4, "\tb", 0)]
    retained += [("lists", 1, "a\tb:2||ss:3|\ts:5", 3)]
    retained += [
        ("lists", 2, "a\t", 1),
        ("lists", 3, "a", 0),
        ("lists", 4, "a\tb:s|:1", 0),
    ]
    check(
        "subject_archive_erasure",
        [
            (archive, line_id, "r", line, removed_count)
            for archive, line_id, line, removed_count in retained
        ],
        pair_lines=with_line_ids(("r", line) for line in pairs),
        list_lines=with_line_ids(("r", line) for line in lists),
        subject_lines=requests(("s", None), ("s", None), ("", None)),
    )


def test_keyed_column_lookup(check):
    lines = [
        "Ann\t30\t1\t0\t2020\t KÄx ",
        "\t31\t\t\t\tkÄX",
        "Ben\t\t\t\t\tb",
        "\t\t\t\t\tc",
        "Dee\t40\td",
    ]
    request_lines = with_line_ids(
        [json.dumps({"sfz": key})] for key in ("KÄX\t", "kÄx", "B", "c", None)
    )
    expected = [("kÄx", "age", "hit", "31"), ("kÄx", "opened", "hit", "2020")]
    expected += [("b", "age", "no_cell", ""), ("b", "opened", "no_cell", "")]
    expected += [("c", "age", "no_row", ""), ("c", "opened", "no_row", "")]
    check(
        "keyed_column_lookup",
        expected,
        crm_lines=with_line_ids(("r", line) for line in lines),
        subject_lines=request_lines,
    )


def test_code_list_coverage(check):
    codes = with_line_ids(
        [
            ("areas.txt", " 012003999"),
            ("areas.txt", "012004"),
            ("segments.csv", '"Aby","1300000"'),
        ]
    )
    records = customers(
        ("a", A, 0, "0120031"),
        ("a", A, 1, "0120032"),
        ("a", B, 0, "099999"),
        ("a", "1", 0, "01200x"),
    )
    expected = [
        ("area", "012003", True, 2),
        ("area", "012004", True, 0),
        ("area", "099999", False, 1),
    ]
    check(
        "code_list_coverage",
        [*expected, ("segment", "1300000", True, 2)],
        code_lines=codes,
        crm_lines=records,
    )
