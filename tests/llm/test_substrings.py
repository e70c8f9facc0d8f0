import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialweave.llm import queries
from dialweave.llm.dedup.recompression import anchors, hash_windows
from dialweave.llm.dedup.substrings import remove_repeated_passages
from dialweave.queries.statements import load_statement
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, sort_rows, tables_folder

SYMBOLS = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)


def brute_force_substring_dedup(rows, window):
    tokenized = [(row[0], words_of(row[1])) for row in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    expected = []
    for doc_id, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + window)
        }
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_words,
            )
        )
    return sort_rows(expected)


def summarize_results(results):
    def expand_removed_spans(row):
        return [pos for start, end in row.removed_spans for pos in range(start, end)]

    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            expand_removed_spans(row),
            words_of(row.kept_text),
        )
        for row in results
    )


def test_query_matches_reference_sql(spark):
    folder = tables_folder("sf0.01")
    sql = load_statement("repeated_passages", queries.SQL_FOLDER)
    assert_matches_sql(queries.repeated_passages(spark, folder), folder, sql)


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from([1, 1, 1, 2, 9])), max_size=60
    ),
    st.integers(1, 20),
)
def test_window_anchor_is_independent_of_context(runs, window):
    words = SYMBOLS[
        [word for word, length in runs for _ in range(length)] + [3] * window
    ]
    starts = np.arange(len(words) - window + 1)
    for start, symbol, pos in zip(starts, *anchors(words, starts, window)):
        isolated = anchors(words[start : start + window], np.array([0]), window)
        assert (symbol, pos - start) == (isolated.symbol[0], isolated.place[0])


def test_anchors_are_shared_across_windows():
    starts = np.arange(len(SYMBOLS) - 34)
    assert len(np.unique(anchors(SYMBOLS, starts, 35).place)) < len(starts) / 10


@given(st.lists(st.integers(0, 1), min_size=12, max_size=80), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(words, window):
    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    hashes = hash_windows(SYMBOLS[words], window).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [12, 35])
def test_matches_brute_force_on_boundary_lengths_near_duplicates_and_periodic_texts(
    spark, window
):
    rng = random.Random(window)
    base_words = generate_text(99, 80).split()
    passages = [
        generate_text(length, length) for length in range(window - 3, window + 4)
    ] * 2
    texts = [
        f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, i)}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        " ".join(f"x{i}" if pos == i else word for pos, word in enumerate(base_words))
        for i in range(0, 80, 3)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    texts += [
        "x " * window,
        "y " * (window + 1),
        "p q r " * 30,
        f"{generate_text(7, 50)} once {generate_text(7, 50)}",
    ]
    rows = list(enumerate(texts))
    assert summarize_results(
        remove_repeated_passages(make_documents_df(spark, rows), window).collect()
    ) == brute_force_substring_dedup(rows, window)


def test_kept_text_preserves_whitespace(spark):
    rows = [
        (1, " first\n\na b\tc  last \n"),
        (2, "a b c"),
        (3, "\na  b\nc é"),
        (4, "A b c"),
    ]
    results = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in results] == [
        " first\n\nlast \n",
        "",
        "\né",
        "A b c",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (11, f"{generate_text(8, 70_000)} {generate_text(6, 45)}", "web"),
    ]
    docs_df = corpus.with_colliding_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' as kept_text", "1 as tag"
    )
    results = remove_repeated_passages(docs_df).collect()
    assert summarize_results(results) == brute_force_substring_dedup(rows, 35)
    corpus.assert_colliding_columns_preserved(results)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, generate_text(1, 99))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert summarize_results(
        remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ) == brute_force_substring_dedup(rows, 35)
