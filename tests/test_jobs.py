"""End-to-end tests of every batch job on raw text files, checked against the equivalent SQL queries."""

import inspect
import shutil

import pyarrow.parquet as pq
import pytest

from dialweave.jobs import JOBS, run_job
from dialweave.plans import export
from dialweave.plans.archives import open_pair_table
from dialweave.plans.call_archive import call_archive
from dialweave.plans.keyed import open_keyed_table
from dialweave.queries import QUERIES
from dialweave.queries.salt import DEMO_SALT
from dialweave.queries.statements import load_statement
from dialweave.settings import ListRules, Pseudonyms, Settings
from dialweave.sources.weights import read_weights
from tests.raw_files import (
    to_text_fields,
    write_raw_files,
    write_text_compatible_tables,
)
from tests.support import (
    assert_same_rows,
    configured,
    list_part_files,
    collect_sorted,
    run_sql,
    tables_folder,
    read_text_rows,
    write_lines,
)

SALTED_SETTINGS = Settings(pseudonyms=Pseudonyms(DEMO_SALT))
INPUTS = {
    "archive": "pairs/calls",
    "broadband": "broadband",
    "calls": "calls",
    "codes": "codes",
    "customers": "crm",
    "lists": "lists",
    "pairs": "pairs",
    "puts": "puts",
    "records": "crm",
    "subjects": "subjects.jsonl",
    "visits": "visits",
    "watch_list": "macs.txt",
    "weights": "weights.txt",
}

# Jobs with a single text output, mapped to the SQL select list that yields the expected fields.
TEXT_OUTPUTS = {
    "broadband_account_counts": "*",
    "call_pair_counts": "number, peer, calls, periods",
    "crm_subject_numbers": "*",
    "host_visit_counts": "*",
    "inverted_peer_lists": "member, owner_list",
    "list_degrees": "owner, entries",
    "mac_watchlist_hits": "subscriber, mac, visit_id",
    "named_field_counts": "*",
    "pair_table_merge": "*",
    "ranked_peer_lists": "owner, peer_list",
    "shared_account_labels": "caseid || '20' || label_no, co_user",
    "similar_numbers_from_lists": "*",
    "similar_subjects": "caseid || '3' || overlap || label_no, candidate",
    "subject_contact_degrees": "subject, contact_degrees",
    "subject_earliest_list": "subject, peer_list, period_no",
    "subject_list_history": "subject, peer_list",
    "subject_second_degree_lists": "subject, second_degree",
    "subscriber_account_counts": "*",
    "subscriber_device_counts": "*",
    "subscriber_mac_pairs": "*",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_text_compatible_tables(
        tables_folder("sf0.01"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture
def stated(tables):
    """Return a function that runs a named reference query with an optional select list and trailing clauses."""
    return lambda name, columns="*", rest="": run_sql(
        tables, f"SELECT {columns} FROM ({load_statement(name)}) {rest}"
    )[1]


@pytest.fixture
def stated_text(stated):
    return lambda *query_args: [to_text_fields(row) for row in stated(*query_args)]


@pytest.fixture(scope="module")
def raw(tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw files")
    write_raw_files(tables, root)
    return root


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def job(spark, raw, output):
    """Return a job runner whose paths default to the raw files and the test's output directory."""

    def run(name, settings=SALTED_SETTINGS, **overrides):
        all_paths = {param: str(raw / path) for param, path in INPUTS.items()} | {
            "output": str(output)
        }
        defaults = {
            param: path
            for param, path in all_paths.items()
            if param in inspect.signature(JOBS[name]).parameters
        }
        return run_job(spark, name, settings, **defaults | overrides)

    return run


@pytest.fixture
def table(spark, output):
    return lambda subdir="": spark.read.parquet(str(output / subdir))


@pytest.fixture(scope="module")
def stored_keys(spark, raw, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("keyed"))
    reports = [
        run_job(
            spark, "keyed_table_upsert", puts=str(raw / "puts" / load_id), output=path
        )
        for load_id in "2010"
    ]
    assert [report["merged"] for report in reports] == [True, True, True, False]
    return path


@pytest.mark.parametrize("name", TEXT_OUTPUTS)
def test_text_output(job, output, name, stated_text):
    job(name)
    assert (
        sorted(read_text_rows(output))
        == sorted(stated_text(name, TEXT_OUTPUTS[name]))
        != []
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "count"), [("top_hosts", "visits"), ("host_exposure_report", "requests")]
)
def test_rankings_are_written_in_order(job, output, name, count, stated_text):
    job(name)
    assert [(*row[:2], row[-1]) for row in read_text_rows(output)] == stated_text(
        name, f"host, {count}, place", "ORDER BY place"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "detail"),
    [("mac_leak_host_report", "detail"), ("phone_leak_host_report", "url")],
)
def test_leak_reports_are_sorted_by_total_and_host(
    job, output, name, detail, stated_text
):
    job(name)
    expected = stated_text(
        name, f"host, host_total, {detail}", "ORDER BY host_total DESC, host"
    )
    assert [row[:2] for row in read_text_rows(output)] == [row[:2] for row in expected]
    assert sorted(read_text_rows(output)) == sorted(expected)


def test_contact_graph_build(job, output, stated_text):
    report = job("contact_graph_build")
    valid_count = (
        report["call_lines"]
        - report["short_call_lines"]
        - report["calls_without_mobile_numbers"]
    )
    assert valid_count == len(stated_text("shared/calls"))
    pairs = stated_text(
        "call_pair_counts", "number, peer, sum(calls), sum(periods)", "GROUP BY ALL"
    )
    assert sorted(read_text_rows(output / "pairs")) == sorted(pairs)
    for ranking in ("by_calls", "by_months"):
        assert sorted(read_text_rows(output / ranking)) == sorted(
            stated_text("contact_graph_build", f"number, {ranking}")
        )


def test_monthly_update_reads_only_new_months(
    spark, job, raw, output, tmp_path, stated
):
    calls_dir = shutil.copytree(
        raw / "calls", tmp_path / "calls", ignore=shutil.ignore_patterns("202406")
    )
    assert job("contact_graph_monthly_update", calls=str(calls_dir))["merged_now"][
        :2
    ] == ["archive", "202401"]
    # Deliberately corrupt synthetic gzip file: the job would fail if it read it.
    (calls_dir / "202401" / "late.gz").write_text("not gzip")
    shutil.copytree(raw / "calls" / "202406", calls_dir / "202406")
    assert job("contact_graph_monthly_update", calls=str(calls_dir))["merged_now"] == [
        "202406"
    ]
    assert_same_rows(
        collect_sorted(open_pair_table(spark, str(output)).read()),
        stated("contact_graph_monthly_update"),
    )


def test_monthly_update_reports_archive_lines_with_too_many_digits(job, tmp_path):
    archive_path = write_lines(
        tmp_path / "archive", ["a\tb\t2000000003", "a\tc\t999999999", "a\td\tmany"]
    )
    report = job(
        "contact_graph_monthly_update",
        archive=archive_path,
        calls=write_lines(tmp_path / "no calls", []),
    )
    assert (
        report["pair_lines"],
        report["bad_pair_lines"],
        report["oversized_pair_lines"],
    ) == (3, 2, 1)


def test_list_inversion_keeps_int64_counts_and_reports_invalid_entries(
    job, output, tmp_path
):
    lists_path = write_lines(tmp_path / "lists/a", [f"a\tb:{2**63 - 1}|c:{2**63}|d:|"])
    assert job("inverted_peer_lists", lists=lists_path)["bad_entries"] == 2
    assert read_text_rows(output) == [("b", f"a:{2**63 - 1}|")]


def test_call_archive_reads_only_new_folders(spark, job, raw, output, tmp_path, stated):
    calls_dir = shutil.copytree(
        raw / "calls", tmp_path / "calls", ignore=shutil.ignore_patterns("202406")
    )
    job("call_archive_restatement", calls=str(calls_dir))
    # Deliberately corrupt synthetic gzip file: the job would fail if it read it.
    (calls_dir / "202401" / "late.gz").write_text("not gzip")
    shutil.copytree(raw / "calls" / "202406", calls_dir / "202406")
    assert list(
        job("call_archive_restatement", calls=str(calls_dir))["rewritten_months"]
    ) == [202406]
    archive_df = call_archive(spark, str(output)).read().drop("caller", "callee")
    assert_same_rows(
        collect_sorted(archive_df),
        stated("call_archive_restatement", "* EXCLUDE (caller, callee)"),
    )


def test_serving_looks_up_keys_after_each_load(job, raw, output, tmp_path, stated_text):
    report = job(
        "presplit_table_serving",
        keys=str(raw / "digests.txt"),
        table_output=str(tmp_path / "table"),
    )
    assert report["ranges"] == 10
    for load_no in (1, 2, 3):
        columns = "lookup_key, range_no, found::TEXT, cell_value"
        expected = stated_text(
            "presplit_table_serving", columns, f"WHERE load_no = {load_no}"
        )
        assert sorted(read_text_rows(output / f"load_{load_no}")) == sorted(expected)


def test_stored_graph_ranking_matches_full_build(job, output, tmp_path, stated_text):
    table_path = str(tmp_path / "stored")
    job(
        "contact_graph_monthly_update",
        archive=write_lines(tmp_path / "no archive", []),
        output=table_path,
    )
    for rank_by, ranking in (("total", "by_calls"), ("periods", "by_months")):
        job(
            "stored_graph_ranking",
            Settings(lists=ListRules(rank_by=rank_by)),
            table=table_path,
        )
        assert sorted(read_text_rows(output / "lists")) == sorted(
            stated_text("contact_graph_build", f"number, {ranking}")
        )
    pairs = stated_text(
        "call_pair_counts", "number, peer, sum(calls), sum(periods)", "GROUP BY ALL"
    )
    assert sorted(read_text_rows(output / "pairs")) == sorted(pairs)
    job(
        "stored_graph_ranking",
        Settings(lists=ListRules(limited=False)),
        table=table_path,
    )
    assert sum(
        entries.count("|") for _, entries in read_text_rows(output / "lists")
    ) == len(pairs)


def test_erasure_preserves_folders_and_line_order_and_is_idempotent(
    job, output, tmp_path, stated
):
    report = job("subject_archive_erasure")
    assert [(report["entries_cut"],)] == stated(
        "subject_archive_erasure", "sum(entries_cut)"
    )
    assert report["erased_pair_lines"] and report["erased_list_lines"]
    folder_expr = "regexp_extract(file_path, '^(.*)/', 1)"
    columns = f"archive, {folder_expr}, list(line ORDER BY file_path, line_id)"
    for archive, folder, lines in stated(
        "subject_archive_erasure", columns, "GROUP BY ALL"
    ):
        assert (
            list(
                map(
                    "\t".join,
                    read_text_rows(
                        output / archive / f"folder={folder.replace('/', '%2F')}"
                    ),
                )
            )
            == lines
        )
    rerun_paths = {
        "pairs": str(output / "pairs"),
        "lists": str(output / "lists"),
        "output": str(tmp_path / "again"),
    }
    rerun_report = job("subject_archive_erasure", **rerun_paths)
    assert (
        rerun_report["entries_cut"]
        == rerun_report["erased_pair_lines"]
        == rerun_report["erased_list_lines"]
        == 0
    )


def test_labels_are_written_to_single_file_regardless_of_size(spark, job, output):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job("case_label_export")
    assert len(list_part_files(output / "labels")) == 1


def test_call_reject_audit(job, output, table, stated, stated_text):
    report = job("call_reject_audit")
    expected = stated_text("call_reject_audit", "* EXCLUDE month_share", "ORDER BY ALL")
    assert [row[:4] for row in read_text_rows(output / "audit")] == expected
    reject_counts = stated(
        "call_reject_audit",
        "outcome, sum(records)",
        "WHERE outcome <> 'kept' GROUP BY ALL",
    )
    assert_same_rows(
        collect_sorted(table("quarantine").groupBy("outcome").count()), reject_counts
    )
    assert report["quarantined_lines"] == sum(count for _, count in reject_counts)


def test_dropped_keys_and_bad_lines_are_counted(job, stated):
    report = job("ranked_peer_lists")
    oversized_groups = stated(
        "shared/pairs", "owner", "GROUP BY folder, owner HAVING count(*) > 100"
    )
    assert report["dropped_keys"] == len(oversized_groups) > 0
    assert report["pair_lines"] - report["bad_pair_lines"] == len(
        stated("shared/pairs", rest="WHERE total IS NOT NULL")
    )


def test_list_decode_encode_round_trip(spark, job, output, table, tmp_path, stated):
    job("list_entry_decode")
    entries = collect_sorted(table().drop("line_id"))
    assert_same_rows(entries, stated("list_entry_decode", "* EXCLUDE line_id"))
    job("list_entry_encode", entries=str(output), output=str(tmp_path / "lists"))
    job("list_entry_decode", lists=str(tmp_path / "lists"))
    assert collect_sorted(table().drop("line_id")) == entries


def test_subject_list_load(job, table, stated):
    report = job("subject_list_load")
    lines = stated(
        "subject_list_load", "row_number() OVER (ORDER BY line_id), tel, caseid, status"
    )
    assert_same_rows(
        collect_sorted(table("subjects").select("line_id", "tel", "caseid")),
        [row[:3] for row in lines if row[3] == "kept"],
    )
    rejected = [(row[0], row[3]) for row in lines if row[3] in ("broken", "incomplete")]
    assert_same_rows(
        collect_sorted(table("quarantine").select("line_id", "status")), rejected
    )
    assert report["broken_subject_lines"] + report["incomplete_subject_lines"] == len(
        rejected
    )


def test_label_export_resumes_after_failure(spark, job, output, monkeypatch, tables):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(export.STAGES, "similar_callers", fail_stage)
        job("case_label_export")
    assert not (output / "labels").exists()
    assert job("case_label_export")["reused_stages"] == [
        "customer_numbers",
        "shared_accounts",
    ]
    expected_df = QUERIES["case_label_export"](spark, tables).select("label", "number")
    assert sorted(read_text_rows(output / "labels")) == collect_sorted(expected_df)

    empty_subjects_path = output.parent / "nobody.jsonl"
    empty_subjects_path.write_text("{}\n")
    assert (
        job("case_label_export", subjects=str(empty_subjects_path))["reused_stages"]
        == []
    )
    assert read_text_rows(output / "labels") == []


def test_account_user_lists(job, output, stated_text):
    job("account_user_lists")
    assert sorted(read_text_rows(output / "by_account")) == sorted(
        stated_text("account_user_lists", "account, user_list")
    )
    columns = "subscriber, string_agg(account || ':' || sightings || '|', '' ORDER BY sightings DESC, account)"
    expected = stated_text(
        "subscriber_account_counts",
        columns,
        "GROUP BY subscriber HAVING count(*) <= 100",
    )
    assert sorted(read_text_rows(output / "by_subscriber")) == sorted(expected)


def test_subscriber_device_profile(job, output, stated_text):
    job("subscriber_device_profile")
    query_suffixes = {
        "profiles": "device_profile",
        "device_counts": "device_counts",
        "mac_pairs": "mac_pairs",
    }
    for subdir, suffix in query_suffixes.items():
        assert sorted(read_text_rows(output / subdir)) == sorted(
            stated_text(f"subscriber_{suffix}")
        )


def test_audience_sketches_merge_across_runs(job, raw, output, stated):
    for probe in ("probe0", "probe1", "probe0"):
        job("approx_host_audience", visits=str(raw / "visits" / probe))
    clauses = "WHERE host IS NOT NULL AND subscriber NOT IN ('', 'none') GROUP BY host ORDER BY host"
    exact_counts = stated(
        "shared/visits", "host, count(*), count(DISTINCT subscriber)", clauses
    )
    actual = sorted(
        (host, int(visits), int(audience))
        for host, visits, audience in read_text_rows(output / "audiences")
    )
    assert actual == [
        (host, visits, pytest.approx(audience, rel=0.05))
        for host, visits, audience in exact_counts
    ]


def test_broadband_line_load(job, table, stated):
    report = job("broadband_line_load")
    fields = ["login", "visit_ts", "client_address", "referrer_b64", "url"]
    expected = stated(
        "broadband_line_load", ", ".join(["folder::INT", *fields]), "WHERE accepted"
    )
    assert_same_rows(
        collect_sorted(table("accepted=true").select("folder", *fields)), expected
    )
    short_lines = stated("shared/broadband", "file_path, line", "WHERE len(field) < 5")
    assert_same_rows(
        collect_sorted(table("accepted=false").select("file_path", "line")), short_lines
    )
    assert report == {
        "accepted_lines": len(expected),
        "rejected_lines": len(short_lines),
    }


def test_crm_first_five_numbers(job, output, stated, stated_text):
    report = job("crm_first_five_numbers")
    assert sorted(read_text_rows(output / "labels")) == sorted(
        stated_text("crm_first_five_numbers", "label, number")
    )
    assert [(report["subjects"], report["numbers"])] == stated(
        "crm_first_five_numbers", "DISTINCT all_subjects, all_numbers"
    )
    assert len(list((output / "matches").glob("source=*"))) == 2


def test_pseudonymised_tables(spark, job, table, tables, stated):
    job("pseudonymized_graph_export")
    assert_same_rows(collect_sorted(table()), stated("pseudonymized_graph_export"))
    job("crm_pseudonymize")
    assert collect_sorted(table().drop("line_id")) == collect_sorted(
        QUERIES["crm_pseudonymize"](spark, tables).drop("line_id")
    )


@pytest.mark.parametrize("name", ["crm_pseudonymize", "pseudonymized_graph_export"])
def test_pseudonymisation_requires_salt(job, name):
    with pytest.raises(ValueError, match="pseudonyms.salt"):
        job(name, Settings())


def test_identity_key_validation(job, table, stated):
    job("identity_key_validation")
    statuses = stated("identity_key_validation", "expected_check, status")
    assert_same_rows(
        collect_sorted(table("statuses").select("expected_check", "status")), statuses
    )
    assert_same_rows(
        collect_sorted(table("quarantine").select("expected_check", "status")),
        [row for row in statuses if row[1] != "valid"],
    )


def test_code_list_load(job, table, stated):
    report = job("code_list_load")
    assert_same_rows(
        collect_sorted(table().select("kind", "code", "city", "listings")),
        stated("code_list_load"),
    )
    assert report["code_lines"] - report["unusable_code_lines"] == len(
        stated("shared/codes")
    )


def test_keyed_table_upsert_is_independent_of_load_order(spark, stored_keys, stated):
    expected = stated(
        "shared/keyed_table", "row_key, cell_value, written_at, put_id, puts"
    )
    assert_same_rows(
        collect_sorted(open_keyed_table(spark, stored_keys).read()), expected
    )


@pytest.mark.parametrize(
    ("name", "keys", "columns"),
    [
        ("keyed_table_scan", "scan.txt", "*"),
        ("digest_lookup_all", "digests.txt", "requested, cell_value"),
        ("digest_lookup_hits", "digests.txt", "requested, cell_value"),
    ],
)
def test_keyed_table_lookups(
    job, raw, output, stored_keys, name, keys, columns, stated_text
):
    job(name, table=stored_keys, keys=str(raw / keys))
    assert sorted(read_text_rows(output)) == sorted(stated_text(name, columns))


def test_hits_and_misses_go_to_separate_outputs(
    job, raw, output, stored_keys, stated_text
):
    outputs = {
        "hits_output": str(output / "hit"),
        "misses_output": str(output / "miss"),
    }
    job(
        "digest_lookup_split",
        table=stored_keys,
        keys=str(raw / "tagged.txt"),
        **outputs,
    )
    for outcome in ("hit", "miss"):
        expected = stated_text(
            "digest_lookup_split", "lookup_key, payload", f"WHERE outcome = '{outcome}'"
        )
        assert sorted(read_text_rows(output / outcome)) == sorted(expected)


def test_salted_rows_are_partitioned_by_bucket_and_sorted(job, output, stated):
    job("salted_row_keys")
    paths = [
        path
        for bucket in range(20)
        for path in list_part_files(output / f"bucket_no={bucket}")
    ]
    keys = [
        (key,)
        for path in paths
        for key in pq.read_table(path)["salted_key"].to_pylist()
    ]
    assert keys == stated("salted_row_keys", "salted_key", "ORDER BY salted_key")


def test_fitted_weights_are_readable_by_scoring_jobs(spark, job, output, stated):
    job("degree_weight_fit")
    assert_same_rows(
        collect_sorted(read_weights(spark, str(output))),
        stated("degree_weight_fit", "idx, weight"),
    )


@pytest.mark.parametrize(
    ("name", "part"),
    [
        ("new_contact_prediction", "scores"),
        ("same_owner_model", "scores"),
        ("calling_profile_segments", "segments"),
    ],
)
def test_saved_model_reproduces_scores_without_retraining(
    job, output, table, name, part
):
    job(name)
    scores = collect_sorted(table(part))
    model_files = list_part_files(output / "model")
    job(name, score_only=True)
    assert_same_rows(collect_sorted(table(part)), scores)
    assert list_part_files(output / "model") == model_files != []


def test_imported_tables_give_same_query_results_as_originals(job, raw, output, stated):
    sources = {
        "call_records": "calls",
        "mobile_visits": "visits",
        "keyed_puts": "puts",
        "degree_weights": "weights.txt",
        "gateway_log": "logs",
        "code_lines": "codes",
        "request_lines": "{digests,tagged}.txt",
        "subject_lines": "subjects.jsonl",
    }
    for name, source in sources.items():
        assert (
            job(
                "table_import",
                source=str(raw / source),
                output=f"{output}/{name}.parquet",
            )["imported_rows"]
            > 0
        )
    for name in (
        "similar_subjects",
        "account_user_lists",
        "digest_lookup_split",
        "log_day_coverage",
        "code_list_load",
    ):
        assert_same_rows(run_sql(output, load_statement(name))[1], stated(name))
    assert (output / "call_records.parquet/folder_month=202406").is_dir()
