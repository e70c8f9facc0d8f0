"""Split texts into sentences and represent each sentence as a set of normalized token variants."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialweave.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from dialweave.llm.common.words import split_words

# Longer letter sequences are split into sliding windows of this size with 50% overlap.
WORD_WINDOW_SIZE = 32

_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\w)(?:[^\W\d_][^\w\s]? ){3,}[^\W\d_](?!\w)")
# RE2 prefilter that selects the few texts the pattern above could match.
_SPACED_LETTERS_PREFILTER = r"(?: \pL[^\pL\s]?){2} \pL(?:\PL|$)"
# Tokens are merged only if their probability of being adjacent by chance in clean text is below this threshold.
_CHANCE_MATCH_THRESHOLD = 1e-8


class TokenizedSentences(NamedTuple):
    """``words`` indexes ``vocabulary``, ``bounds`` holds sentence offsets, and ``text`` maps sentences to texts."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    text_count: int

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each sentence."""
        return np.add.reduceat(values[self.words], self.bounds[:-1])

    def maxima(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values[self.words], self.bounds[:-1])

    def text_maxima(self, values: np.ndarray, lower_bound: float) -> np.ndarray:
        """Return the maximum of the per-sentence ``values`` for each text, clipped below at ``lower_bound``."""
        maxima = np.full(self.text_count, float(lower_bound))
        np.maximum.at(maxima, self.text, values)
        return maxima

    def words_of(self, index: int) -> np.ndarray:
        return self.words[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> TokenizedSentences:
        lengths = np.diff(self.bounds)[indices]
        words = self.words[ranges(self.bounds[indices], lengths)]
        return self._replace(
            words=words, bounds=lengths_to_offsets(lengths), text=self.text[indices]
        )


class TokenMerger:
    """Finds adjacent tokens that concatenate to one of ``words``, such as ``id iot``.

    Comparing every token span with the landmarks would dominate the runtime. ``clean_frequencies`` holds relative word
    frequencies in clean text, which are used to avoid merging common words that are adjacent by chance.
    """

    def __init__(
        self, words: Sequence[str], clean_frequencies: Mapping[str, float]
    ) -> None:
        self._words = pa.array(words, pa.string())
        self._starts = pa.array(
            {word[:end] for word in words for end in range(1, len(word))}, pa.string()
        )
        substrings = {
            word[start:end]
            for word in words
            for end in range(len(word) + 1)
            for start in range(end)
        }
        frequencies = {
            substring: clean_frequencies[substring]
            for substring in substrings
            if substring in clean_frequencies
        }
        self._pieces = pa.array(frequencies.keys(), pa.string())
        self._shares = np.array([*frequencies.values(), 0.0])

    def runs(
        self, vocabulary: pa.Array, token_ids: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the start indices and merged words of matching token spans.

        ``is_boundary`` marks the start of each sentence and the end of the input.
        """
        frequencies = self._shares[
            pc.index_in(vocabulary, self._pieces).fill_null(-1).to_numpy()
        ]
        starts = np.flatnonzero(_is_in(vocabulary, self._starts)[token_ids])
        merged = vocabulary.take(token_ids[starts])
        probability = frequencies[token_ids[starts]]
        length = 1
        while len(starts):
            can_extend = ~is_boundary[starts + length] & _is_in(merged, self._starts)
            starts, next_ids = (
                starts[can_extend],
                token_ids[starts[can_extend] + length],
            )
            merged = pc.binary_join_element_wise(
                merged.filter(can_extend), vocabulary.take(next_ids), ""
            )
            probability = probability[can_extend] * frequencies[next_ids]
            length = length + 1
            is_match = _is_in(merged, self._words) & (
                probability < _CHANCE_MATCH_THRESHOLD
            )
            yield starts[is_match], merged.filter(is_match)


NOOP_TOKEN_MERGER = TokenMerger([], {})


def tokenize_sentences(
    texts: pa.Array, merger: TokenMerger = NOOP_TOKEN_MERGER
) -> TokenizedSentences:
    """Tokenize texts into sentences, splitting on full stops, question marks, exclamation marks and newlines.

    Tokens are lowercased and stripped of any number of non-letters, so ``I.d.i.o.t`` and ``id--iot`` normalize to
    ``idiot``, as does the spaced-out ``i d i o t``. Each run of letters is also emitted as its own word, which splits
    ``you,idiot``. Sentences with no words are dropped.
    """
    tokens = split_words(
        pc.replace_substring(_collapse_spaced_letters(texts), "\n", " . ")
    )
    encoded = tokens.values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    text_offsets = tokens.offsets.to_numpy()
    is_sentence_end = pc.match_substring_regex(
        encoded.dictionary, r"[.!?。！？][^\pL\pN]*$"
    ).to_numpy(zero_copy_only=False)
    is_boundary = np.append(True, is_sentence_end[token_ids])
    is_boundary[text_offsets] = True
    sentence_ids, text_ids = (
        np.cumsum(is_boundary[:-1]) - 1,
        offsets_to_row_indices(text_offsets)[is_boundary[:-1]],
    )

    letter_runs = split_words(
        pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"\PL+", " ")
    )
    normalized = pc.binary_join(letter_runs, "")
    has_letters = (pc.binary_length(normalized).to_numpy() > 0)[token_ids]
    token_ids, sentence_ids = token_ids[has_letters], sentence_ids[has_letters]
    variants = _build_token_variants(normalized, letter_runs)
    merges = list(
        merger.runs(
            normalized,
            token_ids,
            np.append(np.diff(sentence_ids, prepend=-1) > 0, True),
        )
    )
    words = pa.concat_arrays(
        [variants.values, *(merged for _, merged in merges)]
    ).dictionary_encode()

    variant_offsets = variants.offsets.to_numpy()
    word_codes = words.indices.to_numpy()
    counts = np.diff(variant_offsets)[token_ids]
    word_ids = np.append(
        word_codes[ranges(variant_offsets[token_ids], counts)],
        word_codes[variant_offsets[-1] :],
    )
    word_sentence_ids = np.concatenate(
        [
            np.repeat(sentence_ids, counts),
            *(sentence_ids[starts] for starts, _ in merges),
        ]
    )
    pairs = np.sort(word_sentence_ids << 32 | word_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    lengths = np.bincount(pairs >> 32, minlength=len(text_ids))
    return TokenizedSentences(
        words.dictionary,
        pairs & 0xFFFFFFFF,
        lengths_to_offsets(lengths[lengths > 0]),
        text_ids[lengths > 0],
        len(texts),
    )


def _build_token_variants(
    normalized: pa.Array, letter_runs: pa.ListArray
) -> pa.ListArray:
    """Return each distinct token's ``normalized`` form, plus its ``letter_runs`` if it has more than one.

    Long variants are split into sliding windows.
    """
    run_token_ids = offsets_to_row_indices(letter_runs.offsets.to_numpy())
    is_subtoken = letter_runs.value_lengths().to_numpy()[run_token_ids] > 1
    words = pa.concat_arrays([normalized, letter_runs.values.filter(is_subtoken)])
    token_ids = np.append(np.arange(len(normalized)), run_token_ids[is_subtoken])
    is_long = pc.utf8_length(words).to_numpy() > WORD_WINDOW_SIZE
    stride = WORD_WINDOW_SIZE // 2
    long_words = words.filter(is_long).to_pylist()
    slices = (
        [word[i : i + WORD_WINDOW_SIZE] for i in range(0, len(word) - stride, stride)]
        for word in long_words
    )
    windows = pa.array(slices, pa.list_(pa.string()))
    words = pa.concat_arrays([words.filter(~is_long), windows.values])
    token_ids = np.append(
        token_ids[~is_long],
        np.repeat(token_ids[is_long], windows.value_lengths().to_numpy()),
    )
    return to_list_array(
        words.take(np.argsort(token_ids, kind="stable")),
        lengths_to_offsets(np.bincount(token_ids)),
    )


def _collapse_spaced_letters(texts: pa.Array) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
    collapsed = (
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_candidate).to_pylist()
    )
    return pc.replace_with_mask(texts, is_candidate, pa.array(collapsed, texts.type))


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)
