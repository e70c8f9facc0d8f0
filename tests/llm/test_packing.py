import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialweave.llm import queries
from dialweave.llm.packing.local_search import (
    best_fit_decreasing,
    improve_packing,
    lower_bound,
    pack,
)
from dialweave.llm.packing.sequences import assemble_sequences, pack_pieces
from dialweave.llm.packing.tokens import TokenEncoder, tokenize_into_pieces
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, tables_folder

WORD_TOKENS = "word_bpe_49k.json"
BYTE_TOKENS = "byte_bpe_50k.json"


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def word_encoder():
    return TokenEncoder(tokenizer_path(WORD_TOKENS), by_word=True)


def reference_pieces(rows, max_length, name=WORD_TOKENS):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def get_sequence_lengths(packed):
    """Return the token count of each sequence, asserting that its pieces have no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_query_matches_tokenizer_ids_and_minimizes_sequence_count(spark):
    packed = queries.packed_pieces(spark, tables_folder("sf0.001")).collect()
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in corpus.read_sample_rows("documents")],
        4096,
    )
    assert sort_rows(row[:5] for row in packed) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) <= 4096 and len(sequence_lengths) == -(
        -sum(sequence_lengths) // 4096
    )


def test_edge_case_rows_round_trip_through_sequences(spark, as_if_large):
    encoder = TokenEncoder(tokenizer_path(BYTE_TOKENS))
    pieces = tokenize_into_pieces(
        with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        encoder,
        128,
        1,
    )
    sequences = assemble_sequences(pack_pieces(pieces, 128, pool_size=200)).collect()
    recovered = [
        (
            segment.doc_id,
            segment.piece,
            bytes(
                sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)]
            ),
        )
        for sequence in sequences
        for segment in sequence.segments
    ]
    expected = [
        (doc_id, piece, ids)
        for doc_id, piece, _, _, ids in reference_pieces(
            EDGE_CASE_DOCUMENTS, 128, BYTE_TOKENS
        )
    ]
    assert sort_rows(recovered) == sort_rows(expected)
    assert all(
        len(sequence.ids) == 4 * sequence.length <= 4 * 128 for sequence in sequences
    )


def test_pooled_packing_is_efficient_and_deterministic_with_many_duplicates(spark):
    rng = random.Random(0)
    rows = (
        [(i, rng.randint(1, 70)) for i in range(2000)]
        + [(7, 60)] * 1000
        + [(8, None), (9, 0), (None, 101)]
    )
    pieces = with_colliding_columns(
        spark.createDataFrame(rows, "doc_id bigint, length bigint")
    )
    packed = pack_pieces(pieces, 100, pool_size=500).collect()
    assert sort_rows(row[:2] for row in packed if row.sequence_id is None) == sort_rows(
        rows[-3:]
    )
    sequence_lengths = get_sequence_lengths(
        [row for row in packed if row.sequence_id is not None]
    )
    assert max(sequence_lengths) <= 100 and len(sequence_lengths) <= 1.01 * len(
        pack([length for _, length in rows[:-3]], 100)
    )
    corpus.assert_colliding_columns_preserved(packed)
    assert collect_sorted(
        pack_pieces(pieces.repartition(3), 100, pool_size=500)
    ) == sort_rows(map(tuple, packed))


def test_empty_table_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(queries.tokenize_documents(make_documents_df(spark, [])), 8)
        ).collect()
        == []
    )


@given(
    st.lists(
        st.text() | st.text("aAΣİ's., <|endoftext|>\u0f73\u0301\u00a0\x0b\x1c\x851")
    )
)
def test_encoding_by_word_matches_full_text_encoding(texts):
    texts = [*texts, "a<|endoftext|>. <|ENDOFTEXT|> İ, \ufb30."]
    expected = [
        tokenizer(WORD_TOKENS).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert word_encoder().encode(pa.array(texts)).to_pylist() == expected


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(tokenizer_path(BYTE_TOKENS), by_word=True)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_assigns_each_item_once_and_never_adds_bins(lengths):
    bins = pack(lengths, 30)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)
    assert (
        lower_bound(lengths, 30) <= len(bins) <= len(best_fit_decreasing(lengths, 30))
    )


def test_packing_is_near_optimal_on_small_inputs():
    def find_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        first, *rest = lengths
        candidate_loads = {
            (*loads[:i], load + first, *loads[i + 1 :])
            for i, load in enumerate(loads)
            if load + first <= 30
        }
        return min(
            find_min_bins(rest, option)
            for option in [*candidate_loads, (*loads, first)]
        )

    cases = [random.Random(seed).choices(range(5, 18), k=8) for seed in range(200)]
    extra_bins = [len(pack(lengths, 30)) - find_min_bins(lengths) for lengths in cases]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 4


@pytest.mark.parametrize(
    "start",
    [
        pytest.param([[12], [13], [8, 7]], id="moves"),
        pytest.param([[12, 5], [9, 7], [6]], id="one for one"),
        pytest.param([[9, 4, 4], [11, 5], [7]], id="two for one"),
    ],
)
def test_each_exchange_type_can_eliminate_a_bin(start):
    lengths = [length for bin_lengths in start for length in bin_lengths]
    indices = iter(range(len(lengths)))
    assert (
        len(
            improve_packing(
                [[next(indices) for _ in bin_lengths] for bin_lengths in start],
                lengths,
                20,
            )
        )
        == 2
    )


def test_local_search_eliminates_most_excess_best_fit_bins():
    rng, lengths = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    assert len(best_fit_decreasing(lengths, 1000)) > 335
    assert len(pack(lengths, 1000)) < 312
