"""Executor-side text processing: count tokens and n-grams, and compute partial scores from the common ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialweave.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from dialweave.llm.common.batches import iter_text_slices
from dialweave.llm.common.words import split_words
from dialweave.llm.scoring.ppm import extract_ngrams

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
COUNTS_SCHEMA = "token string, gram bigint, count bigint"
TALLY_TYPE = (
    "struct<n_tokens: bigint, n_known: bigint, log_counts: double, score: double, "
    "rare_tokens: array<struct<key: string, times: bigint>>, rare_grams: array<struct<key: bigint, times: bigint>>>"
)
# Limits memory use: n-grams need several arrays, each taking eight bytes per byte of text.
SLICE_BYTES = 2 << 20

_REST_OF_WORD = re.compile(rb"\S*")


class _TextKeys(NamedTuple):
    """The flattened tokens or n-grams of a batch of texts, with per-text offsets."""

    keys: pa.Array
    bounds: np.ndarray


class _KeyAggregates(NamedTuple):
    """Per-text aggregates: the number of common keys, the sum of their values, and the rare keys with their counts."""

    common: np.ndarray
    total: np.ndarray
    rare: pa.Array


def partial_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield token and n-gram counts for each slice of texts, as record batches matching ``COUNTS_SCHEMA``."""
    names = ["token", "gram", "count"]
    text_slices = (
        batch["text"][part]
        for batch in batches
        for part in iter_text_slices(batch["text"], SLICE_BYTES)
    )
    for tokens, ngrams in (
        keys for texts in text_slices for keys in _iter_chunk_keys(texts, order)
    ):
        keys, counts = pc.value_counts(tokens.keys).flatten()
        yield pa.record_batch([keys, pa.nulls(len(keys), pa.int64()), counts], names)
        keys, counts = pc.value_counts(ngrams.keys).flatten()
        yield pa.record_batch([pa.nulls(len(keys), pa.string()), keys, counts], names)


def tally(
    texts: pa.Array, order: int, common_tokens: pa.Table, common_ngrams: pa.Table
) -> pa.Array:
    """Return each text's partial scores from common keys, and the rare keys left to look up, as ``TALLY_TYPE``."""
    partials = pa.concat_arrays(
        [
            _tally(*keys, common_tokens, common_ngrams)
            for keys in _iter_chunk_keys(texts, order)
        ]
    )
    offsets = np.append(np.arange(len(texts)), len(partials))

    def merge_by_text(values: pa.Array) -> pa.Array | np.ndarray:
        if isinstance(values, pa.ListArray):
            return to_list_array(values.values, values.offsets.to_numpy()[offsets])
        return np.add.reduceat(values.to_numpy(), offsets[:-1])

    return pa.StructArray.from_arrays(
        list(map(merge_by_text, partials.flatten())), fields=list(partials.type)
    )


def _tally(
    tokens: _TextKeys,
    ngrams: _TextKeys,
    common_tokens: pa.Table,
    common_ngrams: pa.Table,
) -> pa.Array:
    token_aggs = _aggregate_keys(tokens, common_tokens)
    ngram_aggs = _aggregate_keys(ngrams, common_ngrams)
    fields = {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": token_aggs.common,
        "log_counts": token_aggs.total,
        "score": ngram_aggs.total,
        "rare_tokens": token_aggs.rare,
        "rare_grams": ngram_aggs.rare,
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_chunk_keys(
    texts: pa.Array, order: int
) -> Iterator[tuple[_TextKeys, _TextKeys]]:
    """Yield a slice's tokens and n-grams. Only the last text can exceed ``SLICE_BYTES``; if so, it is chunked."""
    is_long = len(texts) > 0 and texts[-1].as_buffer().size > SLICE_BYTES
    yield _extract_tokens_and_ngrams(texts[:-1] if is_long else texts, order)
    if is_long:
        yield from _chunk_long_text(memoryview(texts[-1].as_buffer()), order)


def _chunk_long_text(
    text: memoryview, order: int
) -> Iterator[tuple[_TextKeys, _TextKeys]]:
    """Yield the keys of each word-aligned chunk, carrying the byte context across chunks, then the end-of-text keys."""

    def to_text_keys(keys: pa.Array | np.ndarray) -> _TextKeys:
        return _TextKeys(pa.array(keys), np.array([0, len(keys)]))

    context, start = b"", 0
    while start < len(text):
        end = _REST_OF_WORD.match(text, start + SLICE_BYTES).end()
        words = split_words(
            pc.ascii_lower(pa.array([bytes(text[start:end])], pa.string()))
        )
        start = end
        if len(words.values):
            joined = (context and context + b" ") + pc.binary_join(words, " ")[
                0
            ].as_buffer().to_pybytes()
            yield to_text_keys(words.values), to_text_keys(
                extract_ngrams(pa.array([joined]), order)[0][len(context) : -1]
            )
            context = joined[-order:]
    yield to_text_keys(pa.array([END_TOKEN])), to_text_keys(
        extract_ngrams(pa.array([context]), order)[0][-1:]
    )


def _extract_tokens_and_ngrams(
    texts: pa.Array, order: int
) -> tuple[_TextKeys, _TextKeys]:
    """Extract both models' keys from the same lowercased words, joined by single spaces for the byte model."""
    words = split_words(pc.ascii_lower(texts))
    ngrams, ngram_offsets = extract_ngrams(pc.binary_join(words, " "), order)
    word_offsets = words.offsets.to_numpy().astype(np.int64)
    token_idx = np.insert(
        np.arange(len(words.values)), word_offsets[1:], len(words.values)
    )
    tokens = pa.concat_arrays([words.values, pa.array([END_TOKEN])]).take(token_idx)
    return _TextKeys(tokens, word_offsets + np.arange(len(word_offsets))), _TextKeys(
        pa.array(ngrams), ngram_offsets
    )


def _aggregate_keys(found: _TextKeys, common: pa.Table) -> _KeyAggregates:
    """Aggregate common and rare keys per text. Every text has an end key, so no ``reduceat`` segment is empty."""
    encoded = found.keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    common_codes = (
        pc.index_in(common["key"], value_set=encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    values = np.zeros(len(encoded.dictionary))
    is_rare = np.ones(len(encoded.dictionary), bool)
    values[common_codes[common_codes >= 0]] = common["value"].to_numpy()[
        common_codes >= 0
    ]
    is_rare[common_codes[common_codes >= 0]] = False

    rare_idx = np.flatnonzero(is_rare[codes])
    rare_offsets = np.searchsorted(rare_idx, found.bounds)
    pairs, counts = np.unique(
        offsets_to_row_indices(rare_offsets) * len(values) + codes[rare_idx],
        return_counts=True,
    )
    text_idx, rare_codes = np.divmod(pairs, max(len(values), 1))
    rare_keys = pa.StructArray.from_arrays(
        [encoded.dictionary.take(rare_codes), pa.array(counts)], ["key", "times"]
    )
    return _KeyAggregates(
        np.diff(found.bounds) - np.diff(rare_offsets),
        np.add.reduceat(values[codes], found.bounds[:-1]),
        to_list_array(
            rare_keys,
            lengths_to_offsets(np.bincount(text_idx, minlength=len(found.bounds) - 1)),
        ),
    )
