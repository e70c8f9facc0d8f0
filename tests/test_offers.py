"""Tests for delivery retries when the destination rejects batches. All log lines are synthetic."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from dialweave.jobs import run_job
from dialweave.settings import Offers, Pace, Settings
from dialweave.streaming import offers
from tests.support import append, delete_last_commit, collect_sorted

UNTIL_IDLE = Pace(until_idle=True)
FILES = {
    ("gw1", "a"): [b"same", b"same", b"", b"\xff", b"last"],
    ("gw1", "b"): [b"one"],
    ("gw2", "a"): [b"x", b"y"],
}
EVENTS = sorted(
    (*file, line_no, body)
    for file, bodies in FILES.items()
    for line_no, body in enumerate(bodies, 1)
)


@pytest.fixture
def paths(tmp_path):
    for (agent, filename), bodies in FILES.items():
        append(tmp_path / "logs" / agent / filename, b"\n".join(bodies) + b"\n")
    return str(tmp_path / "logs"), str(tmp_path / "output")


def test_exponential_backoff_is_capped():
    assert list(map(Offers().wait_ms, [*range(1, 8), 5000])) == [
        0,
        250,
        500,
        1000,
        2000,
        4000,
        4000,
        4000,
    ]


def test_only_rejected_batches_are_retried_after_backoff(spark, paths):
    def accept_nth_batch_on_nth_attempt(batches):
        return batches.withColumn("accepted", col("attempt") >= col("batch_no"))

    settings = Offers(batch_events=2, first_wait_ms=1000, longest_wait_ms=1500)
    offers.forward(
        spark, *paths, accept_nth_batch_on_nth_attempt, UNTIL_IDLE, settings
    ).awaitTermination()
    assert collect_sorted(offers.read_accepted_events(spark, paths[1])) == EVENTS
    assert collect_sorted(offers.read_delivery_counters(spark, paths[1])) == [
        ("gw1", 10, 6, 7, 4),
        ("gw2", 2, 2, 1, 1),
    ]
    first, second, third = sorted(
        {
            row.offered_at
            for row in offers.read_delivery_attempts(spark, paths[1]).collect()
        }
    )
    assert (second - first).total_seconds() >= 1 and (
        third - second
    ).total_seconds() >= 1.5


def test_counters_stay_exact_after_retry_exhaustion_and_crash(spark, paths, tmp_path):
    def run():
        settings = Settings(
            stream=UNTIL_IDLE, offers=Offers(batch_events=4, first_wait_ms=1, per_run=2)
        )
        return run_job(
            spark, "delivery_retry_counters", settings, logs=paths[0], output=paths[1]
        )

    append(tmp_path / "output/paused/gw1", b"")
    with pytest.raises(StreamingQueryException, match="StillRefused"):
        run()
    assert collect_sorted(offers.read_delivery_counters(spark, paths[1])) == [
        ("gw1", 12, 0, 6, 0),
        ("gw2", 2, 2, 1, 1),
    ]
    assert not (tmp_path / "output/_ledger").exists() and not list(
        (tmp_path / "output/_checkpoint/commits").iterdir()
    )

    (tmp_path / "output/paused/gw1").unlink()
    totals = {
        "events_received": 20,
        "events_accepted": 8,
        "batches_received": 10,
        "batches_accepted": 4,
    }
    assert run() == totals
    delete_last_commit(paths[1])
    assert run() == totals
    assert collect_sorted(offers.read_accepted_events(spark, paths[1])) == EVENTS


def test_job_exposes_progress_and_can_be_stopped_during_backoff(spark, paths):
    query = offers.forward(
        spark, *paths, lambda batches: batches.withColumn("accepted", lit(False))
    )
    deadline = time.time() + 60
    try:
        while (
            offers.read_delivery_attempts(spark, paths[1])
            .filter("attempt = 2")
            .isEmpty()
        ):
            assert not query.awaitTermination(0.2) and time.time() < deadline
    finally:
        query.stop()
    assert offers.read_accepted_events(spark, paths[1]).isEmpty()
