"""Tokenize documents and split them into pieces no longer than a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dialweave.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    ranges,
)
from dialweave.llm.common.batches import ArrayFunction, iter_text_slices, sanitize_text
from dialweave.llm.common.words import WordCache, split_words
from dialweave.shipping import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_BATCH_SIZE = 64
# The last letter must be a simple Latin one. Others can normalize to end in an accent that merges with the punctuation.
_PLAIN_WORD_PATTERN = r"^\pL*[A-Za-zß-öø-ÿ][.,]?$"
_PROBE_TEXT = "It's  a\tProbe,\n\nnot a TEXT: 12 3 é. End ."


class TokenEncoder:
    """Encodes text as token ids using a ``tokenizers`` file, which only needs to exist on the driver.

    Set ``by_word`` if the tokenizer is case-insensitive, drops whitespace, and splits punctuation from letters. Each
    distinct word is then encoded only once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_path: str | Path, *, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words) if by_word else None
        if self.encode(pa.array([_PROBE_TEXT])) != self._encode_whole(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                f"{tokenizer_path} heeds case or white space, so it cannot encode by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""
        if self._memo is None:
            return self._encode_whole(texts)
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._memo)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined batches to reduce overhead, then map tokens back to words by offset."""
        word_list = words.to_pylist()
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = [], []
        for batch_start, char_offset in zip(
            range(0, len(words), _WORD_BATCH_SIZE),
            word_starts[::_WORD_BATCH_SIZE].tolist(),
        ):
            text = " ".join(word_list[batch_start : batch_start + _WORD_BATCH_SIZE])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
        return to_list_array(
            np.array(ids, TOKEN_ID_DTYPE),
            np.searchsorted(np.array(token_starts, np.int64), word_starts - 1),
        )


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: TokenEncoder,
    max_length: int,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, zero-based ``piece`` index, ``start`` offset, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``max_length`` are split, into pieces of that length plus a remainder. ``ids`` is a binary column of little-endian
    uint32 values. Duplicate rows and rows with null ids each produce their own pieces, and empty input returns no rows.
    Each text is encoded whole, so a task needs memory for many times its size.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    ship_library(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, offsets = flatten_lists(
                    broadcast_encoder.value.encode(batch["text"][row_slice])
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                yield _pieces(
                    batch["id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts_df = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    schema = f"id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def _encode_by_word(texts: pa.Array, encode_distinct: ArrayFunction) -> pa.ListArray:
    """Encode each distinct word once, and concatenate the token ids for each text."""
    words = split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off a trailing period or comma, so that variants share one cache entry."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(piece_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        lengths,
        token_bytes,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])
