import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialweave.llm import queries
from dialweave.llm.scoring import tallies
from dialweave.llm.scoring.language_model import LanguageModel
from dialweave.llm.scoring.ppm import ContextTrie, extract_ngrams
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_sorted, tables_folder

TEXTS = st.lists(st.text("abcé", max_size=12), max_size=6)


class ReferencePpm:
    """Reference PPM model that scores one symbol at a time using a context dictionary and an exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.counts[context[start:]][symbol] += 1

    def steps(self, text):
        symbols = (None,) * self.order + tuple(text.encode()) + ("end",)
        return (
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        )

    def chance(self, context, symbol):
        probability, excluded = 1, set()
        for start in range(self.order + 1):
            candidates = {
                candidate: count
                for candidate, count in self.counts[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in candidates:
                return (
                    probability
                    * candidates[symbol]
                    / (sum(candidates.values()) + len(candidates))
                )
            if candidates:
                probability *= len(candidates) / (
                    sum(candidates.values()) + len(candidates)
                )
            excluded |= candidates.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        return math.fsum(
            count * math.log10(self.chance(*ngram))
            for ngram, count in Counter(self.steps(text)).items()
        )


def brute_force_scores(training_texts, rows, order):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    model = ReferencePpm(
        [" ".join(split_lowercase_words(text)) for text in training_texts], order
    )
    total = counts.total()
    for doc_id, text, *_ in rows:
        tokens = [*split_lowercase_words(text), None]
        unigram_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        yield doc_id, len(tokens), num_known, total, unigram_score, model.score(
            " ".join(tokens[:-1])
        )


def build_trie(texts, order):
    ngrams, counts = np.unique(
        extract_ngrams(pa.array(texts, pa.string()), order)[0], return_counts=True
    )
    return ContextTrie().grown(ngrams, counts, order)


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in corpus.read_sample_rows("documents")
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    expected = brute_force_scores(
        [text for doc_id, text in rows if not held_out[doc_id]], rows, 4
    )
    actual = queries.language_model_scores(spark, tables_folder("sf0.001"))
    assert_same_rows(
        collect_sorted(actual),
        [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in expected],
    )


@pytest.mark.parametrize(("order", "common_keys"), [(4, 40), (2, 0)])
def test_edge_case_scores_are_independent_of_broadcast_size(
    spark, as_if_large, order, common_keys
):
    training_rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (5, 8)]
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, "never seen before") for doc_id in range(20, 40)
    ]
    model = LanguageModel.train(
        with_colliding_columns(make_documents_df(spark, training_rows)), order
    )
    actual = model.score(
        with_colliding_columns(make_documents_df(spark, rows)), common_keys=common_keys
    )
    assert_same_rows(
        collect_sorted(actual),
        brute_force_scores([row[1] for row in training_rows], rows, order),
    )


def test_empty_tables(spark):
    model = LanguageModel.train(make_documents_df(spark, []))
    assert_same_rows(
        collect_sorted(model.score(make_documents_df(spark, [(1, "a b")]))),
        [(1, 3, 0, 0, 0.0, -4 * math.log10(256))],
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@given(TEXTS, TEXTS, st.integers(1, 5))
def test_trie_matches_reference_ppm(training_texts, texts, order):
    ngrams, offsets = extract_ngrams(pa.array(texts, pa.string()), order)
    scores = np.add.reduceat(
        build_trie(training_texts, order).log10_chances(ngrams), offsets[:-1]
    )
    assert np.allclose(
        scores, [ReferencePpm(training_texts, order).score(text) for text in texts]
    )


@given(TEXTS, st.text("abcd", min_size=3, max_size=3))
def test_symbol_probabilities_sum_to_one_in_any_context(training_texts, context):
    ngrams = (int.from_bytes(context.encode()) << 8) + np.arange(256)
    assert math.isclose(
        (10 ** build_trie(training_texts, 3).log10_chances(ngrams)).sum(), 1
    )


def test_escape_excludes_symbols_seen_in_higher_order_context():
    # Context "a" has counts b=2 and c=1, so the escape probability is 2/5. With b and c excluded, the root context
    # has counts a=3 and end=1, plus an escape count of 2.
    ngram = np.array([int.from_bytes(b"aa")])
    assert math.isclose(
        10 ** build_trie(["ababac"], 1).log10_chances(ngram)[0], 2 / 5 * 3 / 6
    )


def test_unseen_text_scores_much_higher_than_shuffled_text():
    trie = build_trie([generate_text(0, 20_000)], 3)
    text = generate_text(1, 300)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    original_score, shuffled_score = (
        trie.log10_chances(extract_ngrams(pa.array([sample]), 3)[0]).sum()
        for sample in (text, shuffled)
    )
    assert shuffled_score < 2 * original_score < 0


@given(st.text("aBé \n", max_size=60), st.integers(1, 9), st.integers(1, 5))
def test_slicing_preserves_token_and_ngram_counts(text, slice_bytes, order):
    def count_keys():
        empty_lookups = (
            pa.table({"key": pa.nulls(0, key_type), "value": np.zeros(0)})
            for key_type in ("string", "int64")
        )
        counts = Counter()
        for i, row in enumerate(
            tallies.tally(pa.array(["b", text]), order, *empty_lookups).to_pylist()
        ):
            counts[i] += row["n_tokens"]
            for entry in row["rare_tokens"] + row["rare_grams"]:
                counts[i, entry["key"]] += entry["times"]
        return counts

    expected = count_keys()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tallies, "SLICE_BYTES", slice_bytes)
        assert count_keys() == expected


def test_counts_40mb_text_in_bounded_memory():
    batch = pa.record_batch({"text": [f"{generate_text(1, 1000)} " * 8000]})
    tracemalloc.start()
    counts = pa.Table.from_batches(tallies.partial_counts([batch], 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 40e6 and peak < 100e6
    assert (
        counts.filter(counts["token"].is_valid())["count"].to_numpy().sum()
        == 8000 * 1000 + 1
    )
