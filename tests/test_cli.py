"""Tests for the CLI, the settings file and job options."""

import gzip
import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dialweave.cli import main
from dialweave.functions.text import unescape_text
from dialweave.jobs import JOBS
from dialweave.queries import QUERIES
from dialweave.settings import Settings
from dialweave.sinks.folders import write_text
from tests.support import (
    configured,
    list_part_files,
    collect_sorted,
    tables_folder,
    read_text_rows,
    write_lines,
)

REPO_ROOT = Path(__file__).parent.parent
# Synthetic phone numbers.
ANN = "13000000001"
BEN = "13000000002"
CAT = "13000000003"


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Run a job with paths under ``tmp_path``, assert its exit code matches its status, and return its report."""

    def run_job(job, config="", **paths):
        options = {
            "config": write_lines(tmp_path / "settings.toml", [config]),
            "output": "out",
        } | paths
        exit_code = main(
            [
                job,
                *(
                    f"--{option.replace('_', '-')}={tmp_path / path}"
                    for option, path in options.items()
                ),
            ]
        )
        report = json.loads(capsys.readouterr().out.splitlines()[-1])
        assert exit_code == {"succeeded": 0, "failed": 1}[report["status"]]
        return report

    return run_job


def test_delimiter_and_field_positions_are_configurable(cli, tmp_path):
    write_lines(tmp_path / "in/202401/deep/a", [f"{BEN};x,+86{ANN}", "short;line", ""])
    (tmp_path / "in/202401/b.gz").write_bytes(
        gzip.compress(f"{ANN};x;{BEN}\r\n".encode())
    )
    report = cli(
        "call_pair_counts",
        'calls = {delimiter = "[;,]", fields = {caller = 3, callee = 1}}',
        calls="in",
    )
    assert report["counts"] == {"call_lines": 4, "short_call_lines": 2}
    assert sorted(read_text_rows(tmp_path / "out/folder=202401")) == [
        (ANN, BEN, "2", "1"),
        (BEN, ANN, "2", "1"),
    ]


def test_rerun_overwrites_only_the_input_month_partitions(cli, tmp_path):
    for month in ("202401", "202402"):
        write_lines(tmp_path / "in" / month / "a", [f"1\t{ANN}\t{ANN}"])
    cli("call_pair_counts", calls="in")
    write_lines(tmp_path / "in/202402/a", [f"1\t{BEN}\t{BEN}"])
    cli("call_pair_counts", calls="in/202402")
    assert read_text_rows(tmp_path / "out") == [
        (ANN, ANN, "2", "1"),
        (BEN, BEN, "2", "1"),
    ]
    write_lines(tmp_path / "in/202402/a", ["1\t110\t110"])
    cli("call_pair_counts", calls="in/202402")
    assert read_text_rows(tmp_path / "out") == [(ANN, ANN, "2", "1")]


def test_output_is_backed_up_and_replaced_only_on_success(cli, tmp_path):
    write_lines(tmp_path / "first/a", ["a\tb:1|"])
    write_lines(tmp_path / "corrupt/a.gz", ["deliberately not gzip"])
    write_lines(tmp_path / "second/a", ["c"])
    cli("list_degrees", lists="first")
    assert cli("list_degrees", lists="corrupt")["status"] == "failed"
    assert read_text_rows(tmp_path / "out") == [("a", "1")]
    cli("list_degrees", lists="second")
    assert read_text_rows(tmp_path / "out") == [("c", "0")]
    assert read_text_rows(tmp_path / "_replaced") == [("a", "1")]


def test_jobs_can_be_chained_through_output_files(cli, tmp_path):
    write_lines(
        tmp_path / "in/202401/a",
        [f"1\t{ANN}\t{BEN}", f"2\t{ANN}\t{CAT}", f"3\t{CAT}\t{ANN}"],
    )
    write_lines(tmp_path / "in/202402/a", [f"4\t{ANN}\t{BEN}"])
    write_lines(tmp_path / "subjects", [json.dumps({"phone.no": ANN}), "{"])
    cli("call_pair_counts", calls="in", output="pairs")
    cli("ranked_peer_lists", pairs="pairs", output="lists")
    report = cli(
        "subject_earliest_list",
        'subjects.tel = "phone.no"',
        lists="lists",
        subjects="subjects",
    )
    assert read_text_rows(tmp_path / "out") == [(ANN, f"{CAT}:2|{BEN}:1|", "202401")]
    assert report["counts"]["broken_subject_lines"] == 1

    cli("pair_table_merge", pairs="pairs", output="merged")
    cli("ranked_peer_lists", 'lists.rank_by = "periods"', pairs="merged")
    assert (ANN, f"{BEN}:2|{CAT}:1|") in read_text_rows(tmp_path / "out")


def test_large_sums_keep_precision_when_remerged_and_ranked(cli, tmp_path):
    lines = ["a\tp\t999999999"] * 2 + [
        "a\tp\t5",
        "a\tc\t1\t2",
        "a\tc\t1",
        "a\td\t1000000001",
        f"a\te\t{2**63}",
    ]
    write_lines(tmp_path / "in/a", lines)
    assert (
        cli("pair_table_merge", pairs="in", output="once")["counts"]["bad_pair_lines"]
        == 1
    )
    cli("pair_table_merge", pairs="once", output="twice")
    expected = [
        ("a", "c", "2", "2"),
        ("a", "d", "1000000001", ""),
        ("a", "p", "2000000003", ""),
    ]
    assert (
        sorted(read_text_rows(tmp_path / "once"))
        == sorted(read_text_rows(tmp_path / "twice"))
        == expected
    )
    cli("ranked_peer_lists", pairs="twice")
    assert read_text_rows(tmp_path / "out") == [("a", "p:2000000003|d:1000000001|c:2|")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_merge_fails_when_sum_exceeds_int64(spark, cli, tmp_path, ansi):
    write_lines(tmp_path / "in/a", [f"a\tb\t{2**63 - 1}", "a\tb\t1"])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert "overflow" in cli("pair_table_merge", pairs="in")["error"]


def test_peer_list_supports_multiple_counts_near_int64_max(cli, tmp_path):
    write_lines(
        tmp_path / "in/a", [f"a\tb\t{2**63 - 2}", f"a\tc\t{'0' * 30}{2**63 - 1}"]
    )
    cli("ranked_peer_lists", pairs="in")
    assert read_text_rows(tmp_path / "out") == [("a", f"c:{2**63 - 1}|b:{2**63 - 2}|")]


def test_long_list_is_not_truncated_downstream_when_limit_is_disabled(cli, tmp_path):
    write_lines(
        tmp_path / "in/7/a", [f"{ANN}\t{peer}\t{peer}" for peer in range(100_005)]
    )
    write_lines(tmp_path / "subjects", [json.dumps({"tel": ANN})])
    cli("ranked_peer_lists", "lists.limited = false", pairs="in", output="lists")
    cli("list_degrees", lists="lists", output="degrees")
    cli("subject_earliest_list", lists="lists", subjects="subjects")
    assert read_text_rows(tmp_path / "degrees") == [(ANN, "100005")]
    assert read_text_rows(tmp_path / "out") == [
        (ANN, "".join(f"{peer}:{peer}|" for peer in range(100_004, -1, -1)), "7")
    ]


def test_archive_jobs_preserve_backslashes(cli, tmp_path):
    write_lines(tmp_path / "in/a", ["a\\t\tb\\\t1"])
    cli("pair_table_merge", pairs="in", output="merged")
    cli("ranked_peer_lists", pairs="merged")
    assert read_text_rows(tmp_path / "out") == [("a\\t", "b\\:1|")]


def test_incremental_load_reads_only_new_files_and_rejects_modified_files(
    cli, tmp_path
):
    config = "visits.fields = {subscriber = 1, host = 2}"
    for name, subscriber in (("a b", ANN), ("c", BEN)):
        write_lines(tmp_path / "in" / name, [f"{subscriber}\th.test"])
        assert (
            cli("approx_host_audience", config, visits="in")["counts"]["new_files"] == 1
        )
    assert read_text_rows(tmp_path / "out/audiences") == [("h.test", "2", "2")]
    write_lines(tmp_path / "in/c", [f"{BEN}\th.test"] * 2)
    assert (
        "changed since they were merged"
        in cli("approx_host_audience", config, visits="in")["error"]
    )


def test_partial_upsert_preserves_other_cells(cli, tmp_path):
    write_lines(tmp_path / "keys", [" K1", "k2"])
    for name, line in (("1", "Ann\t30\t\t0\t2020\tk1"), ("2", "\t31\t\t\t\tK1")):
        write_lines(tmp_path / "in" / name, [line])
        cli("keyed_column_load", customers="in", output="table")
    paths = {
        "table": str(tmp_path / "table"),
        "keys": str(tmp_path / "keys"),
        "output": str(tmp_path / "out"),
    }
    for column, value in (("name", "Ann"), ("age", "31"), ("number", "")):
        assert (
            main(
                [
                    "keyed_column_lookup",
                    f"--value-column={column}",
                    *(f"--{k}={v}" for k, v in paths.items()),
                ]
            )
            == 0
        )
        assert sorted(read_text_rows(tmp_path / "out")) == [("k1", value), ("k2", "")]


def test_code_list_name_and_format_are_configurable(cli, tmp_path):
    write_lines(tmp_path / "codes/north", ['x;" 012003 "'])
    write_lines(tmp_path / "codes/areas.txt", ["099999"])
    write_lines(
        tmp_path / "crm/a",
        [f"Ann\t30\t{ANN}\t0\t2020\t{area}1965" for area in ("012003", "099999")],
    )
    config = 'codes.lists.north = {kind = "area", separator = ";", column = 2, cleaning = ["unquote", "trim"]}'
    assert (
        cli("code_list_coverage", config, codes="codes", customers="crm")["counts"][
            "unlisted_codes"
        ]
        == 2
    )
    assert sorted(read_text_rows(tmp_path / "out/unlisted")) == [
        ("area", "099999", "1"),
        ("segment", "1300000", "1"),
    ]


def test_pseudonymization_does_not_checkpoint_plaintext_pii(
    spark, cli, tmp_path, monkeypatch
):
    checkpoints = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    write_lines(
        tmp_path / "in/a",
        ["short", f"Annabelle\t30\t{ANN}\t0\t2020\t012003196503230466"],
    )
    cli("crm_pseudonymize", 'pseudonyms.salt = "pepper"', customers="in")
    contents = repr([df.collect() for df in checkpoints])
    assert checkpoints and not any(
        plaintext in contents for plaintext in ("Annabelle", ANN, "012003196503230466")
    )
    assert [
        row.line_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == [2]


@pytest.mark.parametrize(
    ("limited", "owners", "dropped"), [("true", ["b"], 1), ("false", ["a", "b"], 0)]
)
def test_list_size_limit_can_be_disabled(cli, tmp_path, limited, owners, dropped):
    write_lines(
        tmp_path / "in/a", ["a\tx\t1", "a\ty\t2", "a\tz\t3", "b\tx\t1", "b\ty\t1"]
    )
    report = cli(
        "ranked_peer_lists",
        f"lists = {{size_limit = 2, limited = {limited}}}",
        pairs="in",
    )
    assert sorted(owner for owner, _ in read_text_rows(tmp_path / "out")) == owners
    assert report["counts"]["dropped_keys"] == dropped


def test_output_file_count_is_configurable(cli, tmp_path):
    write_lines(tmp_path / "in/a", [f"a\t{peer}\t1" for peer in range(200)])
    cli("pair_table_merge", "output.files = 3", pairs="in")
    assert len(list_part_files(tmp_path / "out")) == 3
    assert len(read_text_rows(tmp_path / "out")) == 200


def test_base64_fields_are_configurable(cli, tmp_path):
    write_lines(tmp_path / "in/a", ["ad1|||?id=42|aHR0cDovL3BpYy50ZXN0Lw=="])
    config = 'broadband.base64 = ["url"]\naccounts = {hosts = ["pic.test"], parameter = "id"}'
    cli("broadband_account_counts", config, broadband="in")
    assert read_text_rows(tmp_path / "out") == [("ad1", "42", "1")]


def test_field_names_are_selected_by_file_name_pattern(cli, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/people_1").write_text(
        f"\N{ZERO WIDTH NO-BREAK SPACE}Ann\t30##Ben##{'x' * 30}\t1##Ben\t\n", "utf-8"
    )
    (tmp_path / "in/ages.txt").write_text("30\tAnn")
    (tmp_path / "in/peopleX1").write_text("Ann\t30")
    config = """[named_files]
        fields = {"people_?" = ["name", "age"], "*.txt" = ["age", "name"]}
        record_delimiter = "##"
        max_line_length = 20"""
    report = cli("named_field_counts", config, records="in")
    assert sorted(read_text_rows(tmp_path / "out")) == [("Ann", "2"), ("Ben", "1")]
    assert report["counts"] == {"lines": 6, "short_lines": 2, "long_lines": 1}


def test_deduplication_keeps_the_last_line_across_file_splits(spark, cli, tmp_path):
    write_lines(tmp_path / "in/a", [f"a\tb\t{count}" for count in range(999, 0, -1)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        cli("ranked_peer_lists", "lists.limited = false", pairs="in")
    assert read_text_rows(tmp_path / "out") == [("a", "b:1|")]


def test_report_escapes_decoded_tabs_and_newlines(cli, tmp_path):
    write_lines(tmp_path / "in/a", ["h.test\t%09%0A=00:11:22:33:44:55"])
    cli("mac_leak_host_report", "visits.fields = {host = 1, url = 2}", visits="in")
    assert read_text_rows(tmp_path / "out") == [
        ("h.test", "1", r"\t\n=00:11:22:33:44:55||")
    ]


def test_text_escaping_round_trips(spark, tmp_path):
    texts = ["".join(chars) for chars in product("\\tnr\t\n\r", repeat=3)]
    write_text(spark.createDataFrame(zip(texts)), str(tmp_path))
    assert collect_sorted(
        spark.read.text(str(tmp_path)).select(unescape_text(col("value")))
    ) == sorted(zip(texts))


def test_lines_are_counted_when_all_are_invalid(cli, tmp_path):
    write_lines(tmp_path / "in/a", ["x", "y"])
    assert cli("host_visit_counts", visits="in")["counts"] == {
        "visit_lines": 2,
        "short_visit_lines": 2,
    }


@pytest.mark.parametrize(
    ("config", "paths", "complaint"),
    [
        ("", {"visits": "absent"}, "PATH_NOT_FOUND"),
        ("", {"visits": "in/a", "output": "in"}, "overlaps"),
        ("", {"visits": "in", "output": "in/out"}, "overlaps"),
        ("", {"visits": "i*/a", "output": "in"}, "overlaps"),
        ("output.fils = 3", {"visits": "in"}, "unknown setting output.fils"),
        ("visits.fields = {url = 1}", {"visits": "in"}, "no position for host"),
        ("visits.fields = {host = 0}", {"visits": "in"}, "must be 1 or more"),
        ('accounts.hosts = "pic.test"', {"visits": "in"}, "accounts.hosts must be"),
    ],
)
def test_failures_are_reported_and_leave_input_unchanged(
    cli, tmp_path, config, paths, complaint
):
    write_lines(tmp_path / "in/a", ["x"])
    assert complaint in cli("host_visit_counts", config, **paths)["error"]
    assert (tmp_path / "in/a").read_text() == "x\n"


def test_query_result_can_be_written_to_output(spark, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "key_range_splits",
                "--tables",
                tables_folder("sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["counts"] == {"rows": 9}


def test_example_settings_match_the_defaults():
    assert (
        Settings.from_toml((REPO_ROOT / "settings.example.toml").read_text())
        == Settings()
    )


def test_readme_lists_every_job_and_query():
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in {**JOBS, **QUERIES} if f"`{name}`" not in readme] == []
