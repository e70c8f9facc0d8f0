"""Compare each exact query with its reference SQL statement."""

import hashlib

import pytest

from dialweave.queries import QUERIES
from dialweave.queries.salt import SALT_SETTING
from dialweave.queries.statements import has_statement, load_statement
from tests.odd_tables import PHONE_NUMBERS, write_tables
from tests.support import (
    assert_matches_sql,
    configured,
    sort_rows,
    collect_sorted,
    run_sql,
    tables_folder,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, name):
    folder = tables_folder("sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), folder, load_statement(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_data_path_matches_sql_on_edge_cases(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, load_statement(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_folder, name):
    assert len(QUERIES[name](spark, empty_folder).collect()) == (
        41 if name == "degree_weight_fit" else 0
    )


def test_crm_pseudonymize_produces_salted_digests(spark, odd_folder):
    def salted_digest(algorithm, value):
        return (
            hashlib.new(algorithm, f"pepper{value}".encode()).hexdigest()
            if value
            else None
        )

    expected = [
        (
            line_id,
            active,
            salted_digest("sha256", number),
            *(salted_digest(algorithm, key) for algorithm in ("md5", "sha1", "sha256")),
            salted_digest("sm3", key).upper(),
        )
        for line_id, _, number, active, key in run_sql(
            odd_folder, load_statement("shared/customers")
        )[1]
    ]
    with configured(spark, {SALT_SETTING: "pepper"}):
        assert collect_sorted(
            QUERIES["crm_pseudonymize"](spark, odd_folder)
        ) == sort_rows(expected)


def test_label_export_includes_labels_from_all_three_methods(spark, odd_folder):
    expected_sql = f"""
        SELECT guid AS request_id, '10' AS code, label_no, label, number FROM ({load_statement("crm_first_five_numbers")})
        UNION
        SELECT caseid, '20', label_no, caseid || '20' || label_no, co_user FROM ({load_statement("shared_account_labels")})
        UNION
        SELECT caseid, '3', label_no, caseid || '3' || overlap || label_no, candidate
        FROM ({load_statement("similar_subjects")})
    """
    assert_matches_sql(
        QUERIES["case_label_export"](spark, odd_folder), odd_folder, expected_sql
    )


def test_period_count_handles_more_months_than_fit_in_one_bitmask_word(spark, tmp_path):
    months = [
        year * 100 + month for year in range(2013, 2025) for month in range(1, 13)
    ]
    calls = [
        (1, month, PHONE_NUMBERS[0], PHONE_NUMBERS[month % 3], None, None)
        for month in months + months[::5]
    ]
    folder = write_tables(tmp_path, {"call_records": calls})
    assert_matches_sql(
        QUERIES["contact_graph_build"](spark, folder),
        folder,
        load_statement("contact_graph_build"),
    )
