"""Test streaming jobs across file arrivals, restarts and batch replays. All logs, including invalid bytes, are synthetic."""

import base64
import gzip
import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dialweave.functions.charsets import decode_bytes
from dialweave.jobs import run_job
from dialweave.plans.keyed import open_keyed_table
from dialweave.settings import GatewayLogs, Pace, Settings
from dialweave.streaming import (
    arrivals,
    byte_ranges,
    folders,
    ledger,
    progress,
    registers,
    tail,
)
from tests.support import (
    append,
    configured,
    delete_last_commit,
    sort_rows,
    collect_sorted,
    write_lines,
)

ANN, BEN = "13000000001", "13000000002"
MAC = "00:11:22:33:44:5A"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def drain(spark, inbox, output):
    """Return a function that runs a streaming job until it is idle, reading one file per batch by default."""

    def run(
        job_name, input_name, log_settings=GatewayLogs(), files_per_batch=1, **paths
    ):
        settings = Settings(
            stream=Pace(files_per_batch=files_per_batch, until_idle=True),
            logs=log_settings,
        )
        return run_job(
            spark,
            job_name,
            settings,
            **{input_name: str(inbox)},
            **paths,
            output=output,
        )

    return run


@pytest.fixture
def crash(output):
    return lambda: delete_last_commit(output)


def wait_for_first_file(spark, output, collector):
    deadline = time.time() + 60
    try:
        while ledger.build_file_report(spark, output).isEmpty():
            assert not collector.awaitTermination(0.2) and time.time() < deadline
    finally:
        collector.stop()


def make_visit_line(visit_id, timestamp, host="sns.pic.example", url="", account="a"):
    referrer = base64.b64encode(f"?uin={account}".encode()).decode()
    return "\t".join([str(visit_id), timestamp, ANN, "D1", host, url, referrer])


def test_duplicate_call_counts_once_but_can_update_last_call_time(
    spark, drain, crash, inbox, output
):
    write_lines(
        inbox / "1",
        [f"1\t{ANN}\t{BEN}\t2024-01-01", f"2\t{ANN}\t{ANN}\t", "3\t110\t110"],
    )
    assert drain("stream_call_pair_counts", "calls")["events_skipped"] == 1
    assert collect_sorted(
        registers.read_pair_counts(spark, output).select("calls")
    ) == [(1,), (1,), (2,)]
    crash()
    write_lines(
        inbox / "2", [f"1\t+86{ANN}\t{BEN}\t2024-05-01", f"1\t{BEN}\t{ANN}\t1970-01-01"]
    )
    drain("stream_call_pair_counts", "calls")
    last_call_time = datetime(2024, 5, 1)
    assert collect_sorted(registers.read_pair_counts(spark, output)) == [
        (ANN, ANN, 2, None),
        (ANN, BEN, 2, last_call_time),
        (BEN, ANN, 2, last_call_time),
    ]


def test_late_visits_update_past_daily_counts(spark, drain, crash, inbox, output):
    write_lines(
        inbox / "1",
        [
            make_visit_line(1, "2020-01-01 23:59:59", "h"),
            make_visit_line(2, "2024-06-01", ""),
            make_visit_line(3, ""),
            "4",
        ],
    )
    report = drain("stream_host_daily_counts", "visits")
    assert (
        report["events_received"],
        report["events_skipped"],
        report["batches_accepted"],
    ) == (4, 2, 1)
    crash()
    write_lines(inbox / "2", [make_visit_line(1, "2020-01-01", "h")])
    drain("stream_host_daily_counts", "visits")
    assert collect_sorted(registers.daily_count_table(spark, output).read()) == [
        (date(2020, 1, 1), "h", 2),
        (date(2024, 6, 1), "", 1),
    ]


def test_late_visit_updates_first_seen_time(spark, drain, crash, inbox, output):
    write_lines(
        inbox / "1",
        [
            make_visit_line(1, "2024-06-01"),
            make_visit_line(2, "2024-06-02"),
            make_visit_line(1, "", account="b"),
        ],
    )
    drain("stream_account_first_seen", "visits")
    crash()
    write_lines(inbox / "2", [make_visit_line(1, "2020-01-01")])
    drain("stream_account_first_seen", "visits")
    expected = [
        (ANN, "a", 2, datetime(2020, 1, 1), datetime(2024, 6, 2)),
        (ANN, "b", 1, None, None),
    ]
    assert collect_sorted(registers.account_table(spark, output).read()) == expected


def test_upsert_keeps_latest_write_regardless_of_arrival_order(
    spark, drain, crash, inbox, output
):
    write_lines(
        inbox / "1", ["5\tk\t2024-02-01\tnew", "6\tK\t2024-02-01\tother", "broken"]
    )
    assert drain("stream_keyed_upsert", "puts")["events_received"] == 3
    crash()
    write_lines(inbox / "2", ["9\tk\t2024-01-01\tlate", "7\tK\t2024-02-01"])
    drain("stream_keyed_upsert", "puts")
    assert collect_sorted(
        open_keyed_table(spark, output).read().select("row_key", "cell_value", "puts")
    ) == [
        ("K", None, 2),
        ("k", "new", 2),
    ]


@pytest.mark.usefixtures("any_size")
def test_alerts_are_deduplicated(spark, drain, crash, inbox, output, tmp_path):
    watch_list = write_lines(tmp_path / "macs", [MAC, MAC])
    write_lines(
        inbox / "1",
        [
            make_visit_line(1, "2024-06-01", url=f"?m={MAC}"),
            make_visit_line(2, "2024-06-02", url=f"?m={MAC.lower()}"),
        ],
    )
    drain("stream_mac_watch_alerts", "visits", watch_list=watch_list)
    alerts = registers.alert_table(spark, output)
    assert collect_sorted(alerts.read().select("visit_day")) == [(date(2024, 6, 1),)]
    crash()
    write_lines(
        inbox / "2",
        [
            make_visit_line(3, timestamp, url=f"?m={MAC}")
            for timestamp in ("2024-06-01 12:00", "2020-01-01", "")
        ],
    )
    drain("stream_mac_watch_alerts", "visits", watch_list=watch_list)
    assert collect_sorted(alerts.read()) == [
        (date(2020, 1, 1), ANN, MAC),
        (date(2024, 6, 1), ANN, MAC),
    ]


def test_deduplication_aggregates_before_shuffle_without_python_udfs(
    spark, inbox, output
):
    skewed_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id < 5, id, 0) as event"
    )
    batches = []
    deduplicated_df = registers.deduplicate_events(
        spark.readStream.schema(skewed_df.schema).parquet(str(inbox)),
        ["event"],
        F.max("id"),
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted(batch_df))
    )
    for input_df in (
        skewed_df,
        spark.createDataFrame([(7, 0), (8, 1), (9, 9)], skewed_df.schema),
    ):
        input_df.write.parquet(str(inbox), mode="append")
        query = writer.trigger(availableNow=True).start(checkpointLocation=output)
        query.awaitTermination()
    assert batches == [
        [(0, 29_999, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True)],
        [(0, 29_999, False), (1, 8, False), (9, 9, True)],
    ]
    plan = query._jsq.explainInternal(False)
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan.partition("Exchange")[2]
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_files_are_delivered_byte_for_byte(spark, drain, crash, inbox, output):
    files = {
        ("gw 1", "split"): [
            b"\xef\xbb\xbfmarked",
            *(b"line %d" % (n // 2) for n in range(300)),
        ],
        ("gw 1", "odd"): [b"", b"", b"\xff\x00\r", b"\xef\xbb\xbf"],
        ("gw2", "odd"): [b"arrives a year late"],
    }
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for file_index, ((agent, name), bodies) in enumerate(files.items()):
            append(inbox / agent / name, b"\n".join(bodies) + b"\n")
            os.utime(inbox / agent / name, (0, time.time() - file_index * 2e7))
            report = drain("log_folder_ingest", "logs")
            if file_index == 0:
                assert (report["events_accepted"], report["batches_accepted"]) == (
                    301,
                    1,
                )
                crash()
    expected = [
        (*file, line_no, body)
        for file, bodies in files.items()
        for line_no, body in enumerate(bodies, 1)
    ]
    assert collect_sorted(folders.read_delivered_lines(spark, output)) == sort_rows(
        expected
    )
    assert all((inbox / agent / name).exists() for agent, name in files)


def test_files_are_not_skipped_or_decompressed_based_on_name(
    spark, drain, inbox, output
):
    files = [
        ("gw", "ok.log"),
        ("gw", "_x.log"),
        ("gw", ".h"),
        ("_gw", "ok"),
        ("gw", "plain.gz"),
    ]
    for agent, name in files:
        append(inbox / agent / name, b"one\nunfinished")
    assert drain("log_folder_ingest", "logs")["batches_accepted"] == len(files)
    expected = [
        (*file, *line) for file in files for line in [(1, b"one"), (2, b"unfinished")]
    ]
    assert collect_sorted(folders.read_delivered_lines(spark, output)) == sort_rows(
        expected
    )


def test_running_stream_discovers_new_files(spark, inbox, output, tmp_path):
    collector = folders.ingest(spark, str(inbox), output)
    append(tmp_path / "gw1/a", b"one\n")
    (tmp_path / "gw1").rename(inbox / "gw1")
    wait_for_first_file(spark, output, collector)
    assert collect_sorted(folders.read_delivered_lines(spark, output)) == [
        ("gw1", "a", 1, b"one")
    ]


def test_line_numbers_stay_contiguous_when_line_spans_byte_ranges(
    spark, drain, inbox, output
):
    bodies = [b"short", b"long" * 100, b"", b"last"]
    append(inbox / "gw/a", b"\n".join(bodies))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        drain("log_folder_ingest", "logs")
    assert collect_sorted(
        folders.read_delivered_lines(spark, output).select("line_no", "body")
    ) == list(enumerate(bodies, 1))


def test_initially_empty_file_is_delivered_once_it_has_content(
    spark, drain, inbox, output
):
    append(inbox / "gw/a", b"")
    assert drain("log_folder_ingest", "logs")["events_received"] == 0
    append(inbox / "gw/a", b"one\n")
    drain("log_folder_ingest", "logs")
    assert collect_sorted(folders.read_delivered_lines(spark, output)) == [
        ("gw", "a", 1, b"one")
    ]


def test_failed_file_listing_is_logged_and_retried(
    spark, inbox, output, tmp_path, monkeypatch, caplog
):
    def fail_listing_once(*_, **__):
        monkeypatch.undo()
        (tmp_path / "gw1").rename(inbox / "gw1")
        raise OSError("the share is away")

    append(tmp_path / "gw1/a", b"one\n")
    monkeypatch.setattr(arrivals, "listed_files", fail_listing_once)
    wait_for_first_file(
        spark, output, folders.ingest(spark, str(inbox), output, Pace(poll_ms=50))
    )
    assert "the share is away" in caplog.text
    assert collect_sorted(folders.read_delivered_lines(spark, output)) == [
        ("gw1", "a", 1, b"one")
    ]


def test_repeated_file_listing_failures_stop_job(spark, inbox, output, monkeypatch):
    def fail_listing(*_):
        raise OSError("the share is gone")

    monkeypatch.setattr(arrivals, "listed_files", fail_listing)
    with pytest.raises(OSError, match="the share is gone"):
        folders.ingest(
            spark, str(inbox), output, Pace(poll_ms=10, failed_looks=3)
        ).awaitTermination()
    assert not spark.streams.active


def test_progress_table_counts_each_batch_once_across_restarts(
    spark, drain, crash, inbox, output
):
    write_lines(inbox / "1", [make_visit_line(1, "2024-06-01"), make_visit_line(2, "")])
    drain("stream_host_daily_counts", "visits")
    crash()
    write_lines(inbox / "2", [make_visit_line(3, "")])
    counter_names = (
        "events_received",
        "events_accepted",
        "batches_received",
        "batches_accepted",
    )
    assert drain("stream_host_daily_counts", "visits") == dict(
        zip(counter_names, (3, 1, 2, 1)), events_skipped=2
    )
    progress_df = progress.read_progress(spark, output).select(
        "batch_id", *counter_names
    )
    assert collect_sorted(progress_df) == [(0, 2, 1, 1, 1), (1, 1, 0, 1, 0)]


def test_only_dated_files_are_counted(spark, drain, crash, inbox, output):
    log_settings = GatewayLogs(date_pattern="[0-9]{8}")
    append(inbox / "gw1/a.20240601", b"ab\n\n")
    append(inbox / "gw1/gateway.log", b"live\n")
    report = drain("stream_dated_log_counters", "logs", log_settings)
    assert (
        report["batches_received"],
        report["batches_accepted"],
        report["events_accepted"],
    ) == (2, 1, 2)
    crash()
    append(inbox / "gw1/20240601.b", "岚\n".encode())
    drain("stream_dated_log_counters", "logs", log_settings)
    assert collect_sorted(folders.read_daily_deliveries(spark, output)) == [
        ("gw1", "20240601", 2, 3, 5)
    ]


@pytest.mark.parametrize(
    ("policy", "outcome"),
    [
        ("quarantine", (False, None, b"a\xff")),
        ("replace", (True, "a\N{REPLACEMENT CHARACTER}", None)),
        ("ignore", (True, "a", None)),
    ],
)
def test_decode_applies_invalid_bytes_policy(
    spark, drain, crash, inbox, output, policy, outcome
):
    log_settings = GatewayLogs(charsets={"gw2": "GBK"}, on_invalid_bytes=policy)
    append(inbox / "gw1/a", "岚\n".encode() + b"a\xff\n")
    drain("stream_log_decode", "logs", log_settings)
    crash()
    append(inbox / "gw2/a", "岚\n".encode("gbk"))
    drain("stream_log_decode", "logs", log_settings)
    output_df = spark.read.schema(
        "line_text string, body binary, decoded boolean"
    ).parquet(output)
    assert collect_sorted(output_df.select("decoded", "line_text", "body")) == [
        outcome,
        (True, "岚", None),
        (True, "岚", None),
    ]


def test_fail_policy_stops_stream_on_invalid_bytes(drain, inbox):
    append(inbox / "gw1/a", b"\xff\n")
    with pytest.raises(StreamingQueryException, match="invalid bytes in gw1/a"):
        drain("stream_log_decode", "logs", GatewayLogs(on_invalid_bytes="fail"))


def test_tail_waits_for_complete_lines_and_resumes_after_restart(
    spark, drain, crash, inbox, output
):
    assert drain("live_log_tail", "logs")["events_received"] == 0
    append(inbox / "gw1/gateway.log", b"one\n\ntw")
    append(inbox / "gw1/other.log", b"not followed\n")
    assert drain("live_log_tail", "logs")["events_received"] == 2
    crash()
    append(inbox / "gw1/gateway.log", b"o\xff\none\nunfinished")
    drain("live_log_tail", "logs")
    delivered_df = tail.read_tailed_lines(spark, output).select("start_offset", "body")
    assert collect_sorted(delivered_df) == [
        (0, b"one"),
        (4, b""),
        (5, b"two\xff"),
        (10, b"one"),
    ]


def test_collector_decodes_complete_logs_in_bounded_batches(
    spark, drain, crash, inbox, output
):
    log_settings = GatewayLogs(
        charsets={"gw2": "gb18030"}, batch_lines=2, batches_at_once=1
    )
    append(inbox / "gw1/2024-06-01", b"old\n")
    append(inbox / "gw1/gateway.log", b"a\n\xff\nb")
    append(inbox / "gw1/notes.txt", b"no log\n")
    append(inbox / "gw2/gateway.log", "岚😀\n".encode("gb18030"))
    report = drain("rolling_log_delivery", "logs", log_settings, files_per_batch=9)
    counter_names = (
        "events_received",
        "events_accepted",
        "batches_received",
        "files_passed_over",
    )
    assert [report[name] for name in counter_names] == [4, 3, 3, 1]
    assert collect_sorted(
        progress.read_progress(spark, output).select("batch_id", "events_received")
    ) == [(0, 3), (1, 1)]
    crash()
    append(inbox / "gw1/gateway.log", b"c\n")
    (inbox / "gw1/gateway.log").rename(inbox / "gw1/gateway.log.2024-06-02")
    append(inbox / "gw1/gateway.log", b"a\n")
    drain("rolling_log_delivery", "logs", log_settings, files_per_batch=9)
    assert collect_sorted(
        tail.read_collected_lines(spark, output).select(
            "agent", "event_no", "line_text", "body"
        )
    ) == [
        ("gw1", 1, "old", None),
        ("gw1", 2, "a", None),
        ("gw1", 3, None, b"\xff"),
        ("gw1", 4, "bc", None),
        ("gw1", 5, "a", None),
        ("gw2", 1, "岚😀", None),
    ]


def test_compression_and_tenth_rotation_during_downtime_cause_no_duplicates_or_loss(
    spark, drain, inbox, output
):
    live_path = inbox / "gw/gateway.log"
    rotated_prefix = "gw/gateway.log.2024-06-01"
    append(inbox / f"{rotated_prefix}.9", b"1\n")
    append(live_path, b"2\n")
    drain("rolling_log_delivery", "logs", files_per_batch=9)
    append(inbox / f"{rotated_prefix}.9.gz", gzip.compress(b"1\n"))
    append(live_path, b"3\n")
    live_path.rename(inbox / f"{rotated_prefix}.10")
    append(live_path, b"4\n")
    report = drain("rolling_log_delivery", "logs", files_per_batch=9)
    assert [
        report[name]
        for name in ("events_accepted", "files_delivered", "files_passed_over")
    ] == [4, 3, 1]
    assert collect_sorted(
        spark.read.parquet(output).select("event_no", "line_text")
    ) == [(n, str(n)) for n in range(1, 5)]


def test_ledger_tracks_every_file_and_rewrites_only_changed_day_partitions(
    spark, drain, inbox, output
):
    contents = {
        "2024-06-02": b"a\nb\n",
        "2024-06-03": b"c\ngone",
        "gateway.log": b"d\nha",
        "old/2024-06-04": b"e\n",
    }
    for name, content in contents.items():
        append(inbox / "gw" / name, content)
    drain("log_file_ledger", "logs", files_per_batch=9)
    unchanged_day_files = (
        ledger.ledger_table(spark, output).read(["2024-06-02"]).inputFiles()
    )
    (inbox / "gw/2024-06-03").unlink()
    append(inbox / "gw/2021-01-01", b"late\n")
    assert drain("log_file_ledger", "logs", files_per_batch=9)["files_lost"] == 1
    assert collect_sorted(ledger.build_file_report(spark, output)) == [
        ("gw", "2021-01-01", "2021-01-01", "delivered", 1, 5, 0),
        ("gw", "2024-06-02", "2024-06-02", "delivered", 2, 4, 0),
        ("gw", "2024-06-03", "2024-06-03", "lost", 1, 2, 4),
        ("gw", "gateway.log", None, "unfinished", 1, 2, 2),
        ("old", "2024-06-04", None, "passed_over", 0, 0, 2),
    ]
    assert (
        ledger.ledger_table(spark, output).read(["2024-06-02"]).inputFiles()
        == unchanged_day_files
    )


def test_failure_between_delivery_and_ledger_update_produces_no_duplicates(
    spark, drain, inbox, output, monkeypatch
):
    def fail_ledger_update(*_):
        raise OSError("lost the connection")

    append(inbox / "gw/gateway.log", b"1\n2\n3\n")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(arrivals, "record", fail_ledger_update)
        drain("live_log_tail", "logs", GatewayLogs(batch_lines=2))
    append(inbox / "gw/gateway.log", b"4\n")
    assert drain("live_log_tail", "logs", files_per_batch=9)["batches_accepted"] == 3
    delivered_df = tail.read_tailed_lines(spark, output).select(
        "event_no", "batch_start", "line_no", "body"
    )
    assert collect_sorted(delivered_df) == [
        (1, 1, 1, b"1"),
        (2, 1, 2, b"2"),
        (3, 3, 3, b"3"),
        (4, 4, 4, b"4"),
    ]


def test_file_deleted_mid_batch_fails_job_or_is_reported_as_lost(
    spark, inbox, output, monkeypatch
):
    def run(fail_on_loss):
        settings = Settings(stream=Pace(until_idle=True, fail_on_loss=fail_on_loss))
        return run_job(spark, "live_log_tail", settings, logs=str(inbox), output=output)

    def delete_file_then_store(*args):
        (inbox / "gw/2024-06-01").unlink()
        monkeypatch.undo()
        byte_ranges.store(*args)

    append(inbox / "gw/2024-06-01", b"1\n2\n")
    append(inbox / "gw/gateway.log", b"3\n")
    monkeypatch.setattr(byte_ranges, "store", delete_file_then_store)
    with pytest.raises(StreamingQueryException, match="gw/2024-06-01 vanished"):
        run(fail_on_loss=True)
    append(inbox / "gw/gateway.log", b"4\n")
    assert run(fail_on_loss=False)["files_lost"] == 1
    assert collect_sorted(ledger.build_file_report(spark, output))[0] == (
        "gw",
        "2024-06-01",
        "2024-06-01",
        "lost",
        0,
        0,
        4,
    )
    assert collect_sorted(
        tail.read_tailed_lines(spark, output).select("event_no", "body")
    ) == [(3, b"3"), (4, b"4")]


def test_running_collector_handles_concurrent_appends_and_rotations(
    spark, drain, inbox, output
):
    collector = tail.follow_logs(spark, str(inbox), output, tail.tail, Pace(poll_ms=10))
    written = []
    try:
        for event_no in range(1, 241):
            written.append((event_no, b"line %d" % event_no))
            for agent in ("gw1", "gw2"):
                append(inbox / agent / "gateway.log", written[-1][1] + b"\n")
                if event_no % (70 if agent == "gw1" else 25) == 0:
                    (inbox / agent / "gateway.log").rename(
                        inbox / agent / f"2024-06-01.{event_no}"
                    )
            assert not collector.awaitTermination(0.05)
    finally:
        collector.stop()
    drain("live_log_tail", "logs", files_per_batch=99)
    delivered_df = tail.read_tailed_lines(spark, output).select(
        "agent", "event_no", "body"
    )
    assert collect_sorted(delivered_df) == [
        (agent, *line) for agent in ("gw1", "gw2") for line in written
    ]


def test_files_with_unchanged_size_and_mtime_are_not_opened(drain, inbox):
    live_path = inbox / "gw/gateway.log"
    append(live_path, b"a\nunfinished")
    drain("live_log_tail", "logs", files_per_batch=9)
    original_stat = live_path.stat()
    live_path.write_bytes(b"\n" * original_stat.st_size)
    os.utime(live_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert drain("live_log_tail", "logs")["events_received"] == 1


def test_unknown_charset_is_rejected_without_utf8_fallback(spark):
    with pytest.raises(ValueError, match="unknown character set for gw1"):
        GatewayLogs(charsets={"gw1": "GBKK"})
    df = spark.createDataFrame(
        [
            (b"a", "GBKK"),
            (b"", "GBKK"),
            (b"61", "hex"),
            (b"a\0", "utf-16LE"),
            (b"a", "utf8"),
        ]
    )
    assert [text for (text,) in df.select(decode_bytes(df[0], df[1])).collect()] == [
        None
    ] * 3 + ["a"] * 2
