"""Positions in growing logs under every kind of rotation, planned and read without a session. All logs are made up."""

import gzip
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from dialweave.settings import GatewayLogs
from dialweave.streaming.ledger import ABSENT, PRESENT, REPLACED
from dialweave.streaming.notices import read_byte_range, plan_byte_ranges
from dialweave.streaming.rotation import DailyLogPolicy, LogFolder, RollingLogPolicy
from tests.support import append


class AgentHarness:
    """One agent's folder, with a collector whose ledger is a dictionary."""

    def __init__(
        self, root, kind=RollingLogPolicy, task_bytes=1000, most_files=1000, **bounds
    ):
        self.root = root.as_uri()
        self.folder = root / "gw"
        self.ledger = {}
        bounds = {"batch_lines": 0, "copy_wait_ms": 5} | bounds
        self.kind = kind(GatewayLogs(live_file="live", batches_at_once=1, **bounds))
        self.task_bytes = task_bytes
        self.most_files = most_files

    def write(self, content, name="live"):
        append(self.folder / name, content)

    def roll(self, name, old="live"):
        (self.folder / old).rename(self.folder / name)

    def plan(self):
        listed = {
            path.name: (path.stat().st_size, path.stat().st_mtime_ns)
            for path in self.folder.iterdir()
        }
        known = {
            entry.file_name: entry
            for entry in self.ledger.values()
            if entry.state != REPLACED
        }
        assert len(known) == sum(
            entry.state != REPLACED for entry in self.ledger.values()
        )
        for name, entry in list(known.items()):
            is_as_left = entry.state == PRESENT and listed.get(name) == (
                entry.size,
                entry.changed_ns,
            )
            if is_as_left and name != "live" and not entry.due:
                del listed[name], known[name]
        changes = list(
            LogFolder(self.root, "gw", self.kind).changes(
                listed, known, len(self.ledger), self.most_files
            )
        )
        self.ledger |= {change.after.generation: change.after for change in changes}
        return list(plan_byte_ranges(changes, self.task_bytes))

    def read(self, stretches):
        return [
            line
            for stretch in stretches
            for line in read_byte_range(self.root, stretch)[1].to_pylist()
        ]

    def poll(self):
        return self.read(self.plan())

    def unread(self):
        unread = (
            (entry.file_name, entry.state, entry.size - entry.delivered_bytes)
            for entry in self.ledger.values()
        )
        return [file for file in unread if file[-1]]


@pytest.fixture
def agent(tmp_path):
    return AgentHarness(tmp_path)


@pytest.mark.parametrize("task_bytes", [1, 2, 7, 1000])
def test_tasks_share_out_a_growing_file_without_gaps_or_overlaps(tmp_path, task_bytes):
    content, agent, delivered = (
        b"\nshort\n" + b"long" * 9 + b"\n\n\nend\n",
        AgentHarness(tmp_path, task_bytes=task_bytes),
        [],
    )
    for at in range(0, len(content), 11):
        agent.write(content[at : at + 11])
        for stretch in agent.plan():
            start, lines = read_byte_range(agent.root, stretch)
            assert not len(lines) or start == sum(len(line) + 1 for line in delivered)
            delivered += lines.to_pylist()
    assert delivered == content.split(b"\n")[:-1]


def test_a_file_that_is_rolled_between_planning_and_reading_is_read_to_its_end_first(
    tmp_path,
):
    agent = AgentHarness(tmp_path, batch_lines=1)
    agent.write(b"a\n")
    planned = agent.plan()
    agent.write(b"b\n")
    agent.roll("2024-06-01")
    agent.write(b"a longer new file\n")
    assert agent.read(planned) == [b"a"]
    assert [agent.poll() for _ in range(3)] == [[b"b"], [b"a longer new file"], []]


def test_a_file_keeps_its_position_while_it_is_away_and_loses_it_when_truncated(agent):
    agent.write(b"a\n")
    agent.poll()
    agent.roll("../away")
    assert agent.poll() == []
    agent.roll("live", old="../away")
    agent.write(b"b\n")
    assert agent.poll() == [b"b"]
    (agent.folder / "live").write_bytes(b"a\n")
    assert agent.poll() == [b"a"]


def test_two_rolls_during_a_stop_lose_nothing(agent):
    agent.write(b"day1\n")
    agent.poll()
    for day, content in enumerate([b"rest of day1\n", b"day2\nunfinished"], 1):
        agent.write(content)
        agent.roll(f"2024-06-0{day}")
    agent.write(b"day3\n")
    assert agent.poll() == [b"rest of day1", b"day2", b"unfinished", b"day3"]


def test_a_new_file_that_opens_like_the_rolled_one_is_not_mistaken_for_it(agent):
    agent.write(b"header\n")
    agent.poll()
    agent.write(b"old\n")
    agent.roll("2024-06-01")
    agent.write(b"header\nnew\n")
    assert agent.poll() == [b"old", b"header", b"new"]


def test_a_late_file_for_an_old_day_is_delivered_whole_however_it_opens(agent):
    agent.write(b"newer\n", "2024-06-09")
    agent.write(b"header\n")
    agent.poll()
    agent.write(b"header\nlate\n", "2024-06-01")
    agent.write(b"other\n", "2024-06-02")
    agent.write(b"live\n")
    assert sorted(agent.poll()) == [b"header", b"late", b"live", b"other"]
    assert agent.unread() == []


def test_a_compressed_copy_repeats_nothing_and_is_reported(agent):
    agent.write(b"old\n", "live.2024-06-01")
    agent.write(b"new\n")
    agent.poll()
    agent.write(packed := gzip.compress(b"old\n"), "live.2024-06-01.gz")
    assert agent.poll() == []
    (agent.folder / "live.2024-06-01").unlink()
    assert agent.poll() == []
    assert agent.unread() == [("live.2024-06-01.gz", PRESENT, len(packed))]


def test_the_tenth_roll_of_a_day_follows_the_ninth(agent):
    agent.write(b"nine\n", "2024-06-01.9")
    agent.write(b"ten\n")
    agent.poll()
    agent.write(b"more of ten\n")
    agent.roll("2024-06-01.10")
    for serial in (100, 11):
        agent.write(b"%d\n" % serial, f"2024-06-01.{serial}")
    assert agent.poll() == [b"more of ten", b"11", b"100"]


def test_files_that_each_move_up_one_number_keep_their_positions(agent):
    for name in ("2024-06-01.2", "2024-06-01.1", "live"):
        agent.write(b"from %s\n" % name.encode(), name)
    agent.poll()
    agent.write(b"unread\n")
    for old, new in (
        ("2024-06-01.2", "2024-06-01.3"),
        ("2024-06-01.1", "2024-06-01.2"),
        ("live", "2024-06-01.1"),
    ):
        agent.roll(new, old)
    assert agent.poll() == [b"unread"]


def test_a_copy_followed_by_truncation_is_a_roll(agent):
    agent.write(b"read\n")
    agent.poll()
    agent.write(b"read\nunread\n", "2024-06-01")
    (agent.folder / "live").write_bytes(b"after the roll\n")
    assert agent.poll() == [b"unread", b"after the roll"]


@pytest.mark.parametrize("kind", [RollingLogPolicy, DailyLogPolicy])
@pytest.mark.parametrize("copied", [0, 3, 7, 12])
def test_a_look_between_copy_and_truncation_repeats_nothing(tmp_path, kind, copied):
    agent = AgentHarness(tmp_path, kind, copy_wait_ms=30_000)
    content = b"read\nunread\n"
    agent.write(content[:5])
    agent.poll()
    agent.write(content[5:])
    agent.write(content[:copied], "2024-06-01")
    with ThreadPoolExecutor() as pool:
        look = pool.submit(agent.poll)
        time.sleep(0.05)
        agent.write(content[copied:], "2024-06-01")
        time.sleep(0.05)
        os.truncate(agent.folder / "live", 0)
        delivered = look.result(timeout=10)
    agent.write(b"after the roll\n")
    assert delivered + agent.poll() == [b"unread", b"after the roll"]
    assert agent.unread() == []


def test_a_rolled_file_that_only_looks_like_a_copy_is_delivered_after_the_wait(
    tmp_path,
):
    agent = AgentHarness(tmp_path, copy_wait_ms=100)
    agent.write(b"same\n")
    agent.roll("2024-06-01")
    agent.write(b"same\nmore\n")
    assert agent.poll() == [b"same", b"same", b"more"]


def test_a_file_like_one_that_was_just_deleted_is_new(agent):
    agent.write(b"header\n", "2024-05-01")
    os.utime(agent.folder / "2024-05-01", (0, 0))
    agent.poll()
    (agent.folder / "2024-05-01").unlink()
    agent.write(b"header\n", "2024-06-01")
    assert agent.poll() == [b"header"]


def test_a_file_that_vanishes_with_unread_lines_is_reported(tmp_path):
    agent = AgentHarness(tmp_path, batch_lines=1)
    agent.write(b"read\nlost\n", "2024-06-01")
    agent.poll()
    (agent.folder / "2024-06-01").unlink()
    assert (agent.poll(), agent.unread()) == ([], [("2024-06-01", ABSENT, 5)])


def test_daily_logs_may_all_grow_and_take_only_their_exact_names(tmp_path):
    agent = AgentHarness(tmp_path, DailyLogPolicy)
    for name in (
        "2024-06-01",
        "live.2024-06-02.3",
        "live",
        "x2024-06-01",
        "2024-06-01.",
        "live.old",
    ):
        agent.write(name.encode() + b"\nha", name)
    assert agent.poll() == [b"2024-06-01", b"live.2024-06-02.3", b"live"]
    agent.write(b"lf\n", "2024-06-01")
    assert agent.poll() == [b"half"]


@pytest.mark.parametrize("most_files", [2, 1000])
@pytest.mark.parametrize(
    ("batch_lines", "batch_bytes"), [(0, 1), (0, 12), (1, 1000), (3, 1000), (3, 9)]
)
def test_any_run_of_appends_and_rolls_comes_in_order_in_bounded_batches(
    tmp_path, batch_lines, batch_bytes, most_files
):
    chance, written, batches = random.Random(batch_lines + batch_bytes), [], []
    agent = AgentHarness(
        tmp_path,
        task_bytes=5,
        most_files=most_files,
        batch_lines=batch_lines,
        batch_bytes=batch_bytes,
    )
    for step in range(100):
        written.append(chance.choice([b"", b"same", b"a longer line"]))
        for piece in (written[-1][:2], written[-1][2:] + b"\n"):
            agent.write(piece)
            if chance.random() < 0.2:
                batches.append(agent.poll())
        if chance.random() < 0.2:
            agent.roll(f"2024-06-01.{step}")
    batches += [agent.poll() for _ in written]
    assert [line for batch in batches for line in batch] == written
    assert all(len(batch) <= (batch_lines or len(batch)) for batch in batches)
    assert all(
        sum(len(line) + 1 for line in batch[:-1]) < batch_bytes for batch in batches
    )
    assert agent.unread() == []
