"""Word tokenization. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, trim

from dialweave.llm.common.arrays import to_list_array, lengths_to_offsets
from dialweave.llm.common.batches import ArrayFunction, sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(column: str) -> Column:
    return regexp_count(sanitize_text(column), lit(WORD_PATTERN)).cast("bigint")


def normalize_whitespace(column: str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(column, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return to_list_array(
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class WordCache:
    """Memoize an expensive per-word function in Arrow arrays, using up to roughly ``capacity`` bytes.

    When an empty cache is broadcast, each Python worker populates its own copy across all its tasks in a stage.
    The cache is cleared when it exceeds capacity, which affects performance but never results.
    """

    def __init__(self, func: ArrayFunction, capacity: int = 64 << 20) -> None:
        self._compute = func
        self._capacity = capacity
        self._pages: list[tuple[pa.Array, pa.Array]] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each word. ``words`` must not contain duplicates."""
        if (
            sum(keys.nbytes + values.nbytes for keys, values in self._pages)
            > self._capacity
        ):
            self._pages.clear()
        cached_words = pa.chunked_array([keys for keys, _ in self._pages], words.type)
        word_indices = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        is_hit = word_indices >= 0
        page_offsets = lengths_to_offsets([len(keys) for keys, _ in self._pages])
        hit_values = [
            values.filter(is_hit[offset : offset + len(values)])
            for offset, (_, values) in zip(page_offsets, self._pages)
        ]

        miss_indices = np.delete(np.arange(len(words)), word_indices[is_hit])
        new_words = words.take(miss_indices)
        new_values = self._compute(new_words)
        if len(miss_indices):
            self._pages.append((new_words, new_values))
        result_indices = np.empty(len(words), np.int64)
        result_indices[np.concatenate([word_indices[is_hit], miss_indices])] = (
            np.arange(len(words))
        )
        return pa.concat_arrays([*hit_values, new_values]).take(result_indices)
