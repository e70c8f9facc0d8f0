"""Test the generic operators against plain Python, with some null keys and a hot key holding a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from dialweave import files
from dialweave.operators import groups, key_ranges, ordering, pairs
from dialweave.operators.frequent import find_frequent_values, top_k_by_count
from dialweave.operators.lookup import LookupTable, join_lookup, with_group_size
from dialweave.operators.ranked_lists import build_latest_ranked_lists
from dialweave.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    SHARD_COLUMN,
    HotKeys,
    row_hash,
)
from dialweave.sinks.folders import write_text
from dialweave.sinks.paged_lines import PagedTextDataSource
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    sort_rows,
    collect_sorted,
    read_text_rows,
)

RNG = random.Random(7)
ROWS = [
    (
        RNG.choice(["hot"] * 40 + [None] * 4 + [f"k{n}" for n in range(76)]),
        serial,
        RNG.choice("aaab"),
    )
    for serial in RNG.sample(range(10_000), 400)
]
ROWS_BY_KEY = defaultdict(list)
for ROW in sorted(ROWS, key=lambda row: row[1]):
    ROWS_BY_KEY[ROW[0]].append(ROW)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, serial int, value string")


@pytest.fixture
def many_rows(spark):
    """Yield a skewed DataFrame of 60,000 rows, a third of which share one key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    with configured(spark, LARGE_DATA_CONF | {HOT_KEY_ROWS_SETTING: "2000"}):
        yield spark.range(60_000, numPartitions=32).select(key.alias("key"))


def max_partition_fraction(rows):
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("any_size")
def test_lookups(spark, rows):
    labels = {"hot": "H", "k1": "one", "k2": None, "unused": "U"}
    lookup = LookupTable(
        spark.createDataFrame(list(labels.items()), "name string, label string"), "name"
    )
    matched_rows = [row for row in ROWS if row[0] in labels]
    assert collect_sorted(lookup.attach(rows, "key")) == sort_rows(
        (*row, labels[row[0]]) for row in matched_rows
    )
    assert collect_sorted(lookup.attach(rows, "key", "left")) == sort_rows(
        (*row, labels.get(row[0])) for row in ROWS
    )
    assert collect_sorted(lookup.matching(rows, "key")) == sort_rows(matched_rows)
    assert collect_sorted(lookup.missing(rows, "key")) == sort_rows(
        row for row in ROWS if row[0] not in labels
    )


@pytest.mark.parametrize(("threshold", "is_stored"), [("1MB", False), ("100", True)])
def test_join_lookup_materializes_table_only_if_files_are_large(
    spark, rows, tmp_path, threshold, is_stored
):
    labels = {"hot": "H", "k1": "one", "k2": None, "unused": "U"}
    spark.createDataFrame(
        list(labels.items()), "key string, label string"
    ).write.parquet(f"{tmp_path}/labels")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_lookup(
            rows.select("serial", "key"),
            spark.read.parquet(f"{tmp_path}/labels"),
            "key",
            "left",
        )
        assert (joined_df.inputFiles() == []) == is_stored
        assert collect_sorted(joined_df) == sort_rows(
            (serial, key, labels.get(key)) for key, serial, _ in ROWS
        )


@pytest.mark.parametrize(
    "payload",
    [
        "array(repeat('x', {}))",
        "sequence(1, {})",
        "struct(repeat('x', {}) as `a.b`, cast(null as array<int>) as none)",
        "array(struct(repeat('x', {})))",
        "map(id, repeat('x', {}))",
    ],
)
def test_lookup_broadcast_depends_on_measured_size(spark, payload):
    def make_table(width):
        return spark.range(10).select(
            "id", expr(payload.format(width)).alias("payload")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        assert LookupTable(make_table(10), "id").is_small
        assert not LookupTable(make_table(1000), "id").is_small


def test_join_spreads_hot_key_across_partitions(spark, many_rows):
    lookup_df = spark.range(-1, 60_000).select(col("id").alias("key"))
    assert max_partition_fraction(many_rows.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(LookupTable(lookup_df, "key").attach(many_rows)) < 1 / 5
    )


def test_sort_spreads_duplicates_across_partitions(many_rows):
    sorted_df = ordering.sort_balanced(many_rows, ["key"]).checkpoint()
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max_partition_fraction(sorted_df) < 1 / 5


def test_only_skewed_keys_are_detected_as_hot(many_rows):
    _, hot_df = HotKeys.find(many_rows, ["key"]).split(many_rows, ["key"])
    assert collect_sorted(hot_df.groupBy("key").count()) == [(-1, 20_000)]
    assert HotKeys.find(many_rows.filter("key >= 0"), ["key"]) is None


@pytest.mark.usefixtures("as_if_large")
def test_thousands_of_hot_keys_are_all_sharded(spark):
    df = spark.range(100_000).withColumn("key", col("id") % 2500)
    shard_counts = (
        HotKeys.find(df, ["key"])
        .scatter(df, ["key"])
        .groupBy("key")
        .agg(count_distinct(SHARD_COLUMN).alias("n"))
    )
    assert shard_counts.filter("n > 1").count() == 2500


@pytest.mark.usefixtures("any_size")
def test_group_sizes(rows):
    expected = sort_rows((*row, len(ROWS_BY_KEY[row[0]])) for row in ROWS if row[0])
    assert collect_sorted(with_group_size(rows, "key", "size")) == expected


def test_latest_and_top_n_per_key(rows):
    assert collect_sorted(
        groups.latest_per_key(rows, ["key"], ["serial"])
    ) == sort_rows(group[-1] for group in ROWS_BY_KEY.values())
    expected = sort_rows(
        (*row, rank)
        for group in ROWS_BY_KEY.values()
        for rank, row in enumerate(group[:2], start=1)
    )
    assert (
        collect_sorted(groups.top_n_per_key(rows, ["key"], ["serial"], 2)) == expected
    )


@pytest.mark.parametrize("largest_pushed_limit", ["1000", "2"])
def test_group_size_limit_is_inclusive(spark, rows, largest_pushed_limit):
    assert {4, 5} <= {len(group) for group in ROWS_BY_KEY.values()}
    small_groups = {key: group for key, group in ROWS_BY_KEY.items() if len(group) <= 4}
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_pushed_limit}
    ):
        assert collect_sorted(groups.drop_large_groups(rows, ["key"], 4)) == sort_rows(
            row for group in small_groups.values() for row in group
        )
        arrays = groups.collect_bounded_arrays(
            rows, "key", "serial", 4, "serials"
        ).collect()
    assert {key: sorted(serials) for key, serials in arrays} == {
        key: [row[1] for row in group] for key, group in small_groups.items()
    }


def test_group_limit_is_applied_before_shuffle(rows, capsys):
    groups.collect_bounded_arrays(rows, "key", "serial", 100, "serials").explain()
    assert "101, Partial" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.usefixtures("any_size")
def test_global_row_numbers(rows):
    descending_rows = sorted(ROWS, key=lambda row: -row[1])
    expected = sort_rows(
        (*row, row_number) for row_number, row in enumerate(descending_rows, start=1)
    )
    assert (
        collect_sorted(ordering.with_row_number(rows, [desc("serial")], "place"))
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_row_numbers_per_key(rows):
    expected = sort_rows(
        (*row, row_number)
        for group in ROWS_BY_KEY.values()
        for row_number, row in enumerate(group[::-1], start=1)
    )
    assert (
        collect_sorted(
            ordering.with_row_number_per_key(rows, ["key"], [desc("serial")], "place")
        )
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_consecutive_equal_values_share_run_number(rows):
    expected = [
        (*row, run_no)
        for group in ROWS_BY_KEY.values()
        for run_no, (_, run) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    assert collect_sorted(
        ordering.with_run_number(rows, "key", ["serial"], "value", "run_no")
    ) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_one_run_can_span_many_blocks(spark):
    df = spark.range(200).select(
        lit("hot").alias("key"), "id", (col("id") >= 190).alias("late")
    )
    run_sizes = (
        ordering.with_run_number(df, "key", ["id"], "late", "run_no")
        .groupBy("run_no")
        .count()
    )
    assert collect_sorted(run_sizes) == [(1, 190), (2, 10)]


def test_self_loop_is_counted_in_both_directions(spark):
    calls = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("c", "c")], "one string, two string"
    )
    counts = (
        pairs.canonicalize_pairs(calls, "one", "two").groupBy("low", "high").count()
    )
    assert collect_sorted(
        pairs.symmetrize_pair_counts(counts, "near", "far", "count")
    ) == [
        ("a", "b", 2),
        ("b", "a", 2),
        ("c", "c", 2),
    ]


@pytest.fixture
def restated(spark):
    counts = [("a", 9), ("b", 2), ("c", 10), ("a", 2), ("b", None), ("d", 1)]
    return spark.createDataFrame(
        [("k", *entry, line_no) for line_no, entry in enumerate(counts)],
        "key string, member string, n long, line int",
    )


def test_duplicate_and_invalid_entries_count_toward_limit_but_are_not_listed(restated):
    assert collect_sorted(
        build_latest_ranked_lists(restated, ["key"], "member", "n", ["line"], 6)
    ) == [("k", 4, 15, "c:10|a:2|b:2|d:1|")]
    assert (
        collect_sorted(
            build_latest_ranked_lists(restated, ["key"], "member", "n", ["line"], 5)
        )
        == []
    )


@pytest.mark.usefixtures("any_size")
def test_unlimited_list_is_written_as_one_line(spark, tmp_path):
    folder_expr = "array('', 'a/b=c')[id % 2] as folder"
    long_lists_df = spark.range(600).selectExpr(
        folder_expr, "'k' as key", "string(id) as m", "id as n"
    )
    short_list_df = spark.sql("select '' as folder, 'j' as key, 'é' as m, 1L as n")
    lists_df = build_latest_ranked_lists(
        long_lists_df.union(short_list_df), ["key", "folder"], "m", "n", ["n"], None
    ).drop("members", "total")
    for file_count in (None, 1):
        write_text(lists_df, str(tmp_path / "lists"), ["key"], file_count)
        written_df = spark.read.text(str(tmp_path / "lists")).select("folder", "value")
        even_line, odd_line = (
            "k\t" + "".join(f"{n}:{n}|" for n in range(max_id, -1, -2))
            for max_id in (598, 599)
        )
        assert collect_sorted(written_df) == [
            (None, "j\té:1|"),
            (None, even_line),
            ("a/b=c", odd_line),
        ]


def test_partition_stays_readable_after_failed_overwrite(spark, tmp_path, monkeypatch):
    def make_month_df(value_expr):
        return spark.sql(f"select '202401' as folder, {value_expr} as value")

    def fail_on_new_folders(session, src, dst):
        if "/new/" in src:
            raise OSError("lost the connection")
        original_move(session, src, dst)

    output = str(tmp_path / "months")
    original_move = files.move
    write_text(make_month_df("'old'"), output, only_folders=[202401])
    monkeypatch.setattr(files, "move", fail_on_new_folders)
    for value_expr, error in (
        ("raise_error('a broken row')", "a broken row"),
        ("'new'", "lost the connection"),
    ):
        with pytest.raises(Exception, match=error):
            write_text(make_month_df(value_expr), output, only_folders=[202401])
        assert read_text_rows(output) == [("old",)]


@pytest.mark.parametrize("stop", [OSError, KeyboardInterrupt])
def test_multi_partition_overwrite_rolls_back_after_failure_or_interrupt(
    spark, tmp_path, monkeypatch, stop
):
    def write_months(value, months, cleared_months=()):
        df = spark.sql(
            f"select explode(array({', '.join(months)})) as folder, '{value}' as value"
        )
        write_text(df, output, only_folders=[*months, *cleared_months])

    def fail_once(*args):
        if next(moves_left) == 0:
            raise stop
        original_move(*args)

    output = str(tmp_path / "months")
    original_move = files.move
    write_months("old", ["1", "2", "3"])
    for moves_before_failure in range(8):
        moves_left = iter(range(moves_before_failure, -99, -1))
        with monkeypatch.context() as patch, pytest.raises(stop):
            patch.setattr(files, "move", fail_once)
            write_months("new", ["1", "3", "4"], cleared_months=["2"])
        if stop is KeyboardInterrupt:
            write_text(
                spark.sql("select 1 as folder, 1 as value where false"),
                output,
                only_folders=[],
            )
        assert read_text_rows(output) == [("old",)] * 3
    write_months("new", ["1", "4"], cleared_months=["2"])
    assert [read_text_rows(f"{output}/folder={month}") for month in "1234"] == [
        [("new",)],
        [],
        [("old",)],
        [("new",)],
    ]


def test_long_line_is_streamed_with_bounded_memory(tmp_path):
    def generate_pages():
        for page_no in range(200):
            allocated_bytes.append(pa.total_allocated_bytes())
            text = ("" if page_no else "\nk\t") + "x" * 100_000
            yield pa.record_batch({"text": [text], "folder": pa.nulls(1, pa.string())})

    allocated_bytes = []
    writer = PagedTextDataSource({"path": tmp_path.as_uri()}).writer(None, False)
    writer.commit([writer.write(generate_pages())])
    assert read_text_rows(tmp_path) == [("k", "x" * 20_000_000)]
    assert max(allocated_bytes) - allocated_bytes[0] < 1_000_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [0, 9, 10, 57])
def test_exact_split_keys(spark, size):
    keys = sorted(("Aa岚"[n % 3] + str(n) for n in range(size)), key=str.encode)
    df = spark.createDataFrame([(key,) for key in keys + keys[:1] * 30], "key string")
    step = size // 10
    expected = [(n, keys[n * step], n * step) for n in range(1, 10) if step]
    assert (
        collect_sorted(key_ranges.compute_exact_split_keys(df, "key", 10)) == expected
    )


@pytest.mark.parametrize("size", [9, 10, 19, 200_000])
def test_sampled_split_keys_approximate_distinct_key_quantiles(spark, size):
    keys = (
        spark.range(size)
        .union(spark.range(size).select(lit(0)))
        .select(format_string("%07d", "id").alias("key"))
    )
    splits = collect_sorted(key_ranges.sample_split_keys(keys, "key", 10))
    assert [split_no for split_no, _ in splits] == (
        list(range(1, 10)) if size >= 10 else []
    )
    assert len({key for _, key in splits}) == len(splits)
    assert all(
        abs(int(key) - split_no * size / 10) <= 0.015 * size + 1
        for split_no, key in splits
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [1, 30, len(ROWS_BY_KEY) - 2, len(ROWS_BY_KEY)])
def test_top_k_breaks_ties_by_value(rows, size):
    ranked = sorted((-len(group), key) for key, group in ROWS_BY_KEY.items() if key)[
        :size
    ]
    expected = [
        (key, -neg_count, rank) for rank, (neg_count, key) in enumerate(ranked, start=1)
    ]
    assert collect_sorted(
        top_k_by_count(rows.dropna().groupBy("key").count(), "key", "count", size)
    ) == sort_rows(expected)


def test_split_keys_are_inclusive_lower_bounds(spark):
    keys = spark.createDataFrame(
        [(key,) for key in ["", "a", "b", "c", "d", "f", "g"]], "key string"
    )
    assert [
        row[0]
        for row in keys.select(key_ranges.find_range_index(col("key"), "bdf")).collect()
    ] == [0, 0, 1, 1, 2, 3, 3]


@pytest.mark.parametrize(
    "arrange",
    [
        lambda rows: rows.coalesce(1),
        lambda rows: rows.repartition(40),
        lambda rows: rows.orderBy("value"),
    ],
)
def test_frequent_values_meet_error_bounds_for_any_partitioning(spark, arrange):
    true_counts = Counter({"": 50_000, "edge": 400, "above": 700, "below": 199})
    total = 200_000
    rare_df = spark.range(total - true_counts.total()).select(
        col("id").cast("string").alias("value")
    )
    df = spark.createDataFrame(
        [(value,) for value in [*true_counts.elements(), None]], "value string"
    ).union(rare_df)
    actual = collect_sorted(
        find_frequent_values(arrange(df).checkpoint(), "value", 0.002)
    )
    assert [value for value, _, _ in actual] == ["", "above", "edge"]
    assert all(
        abs(count - true_counts[value]) <= total * 0.002 / 8 and row_count == total
        for value, count, row_count in actual
    )


def test_row_hash_ignores_maps_and_floats_inside_structs(spark):
    df = spark.range(4, numPartitions=1).selectExpr(
        "1 as key", "struct(map(id, id)) as a", "struct(id / 3) as b"
    )
    assert len(set(df.select(row_hash(df)).collect())) == 1


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_small_lookup_is_broadcast_only_when_allowed(spark, may_broadcast):
    unmatched_df = LookupTable(spark.range(3), "id", may_broadcast).missing(
        spark.range(5)
    )
    assert collect_sorted(unmatched_df) == [(3,), (4,)]
    assert (
        "Broadcast" in unmatched_df._jdf.queryExecution().executedPlan().toString()
    ) == may_broadcast
