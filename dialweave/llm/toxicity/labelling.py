"""Derive sentence-level labels from document-level labels.

Every sentence in a clean document is clean. Most sentences in a toxic document are also clean, so only those containing
a discriminative word are labelled toxic; the rest are left unlabelled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dialweave.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from dialweave.llm.toxicity.kernel import code_points
from dialweave.llm.toxicity.sentences import TokenizedSentences

# Words are scored by character n-grams of this length, so that words with the same stem share evidence.
_CHAR_NGRAM_LENGTH = 5
# Minimum ratio of toxic to clean document frequency for an n-gram to be discriminative.
_MIN_CONTRAST = 10
_FALSE_DISCOVERY_PROBABILITY = 0.05
_HASH_BASE = 1_000_003


class LabelledSentences(NamedTuple):
    """Indices of ``toxic`` and ``clean`` sentences. ``blamed`` is the word each toxic sentence is attributed to."""

    toxic: np.ndarray
    clean: np.ndarray
    blamed: np.ndarray


def label_sentences(
    sentences: TokenizedSentences, is_toxic_text: np.ndarray
) -> LabelledSentences:
    """Deduplicate and label sentences. A sentence that is the only one in its text inherits the text's label."""
    in_toxic_text = is_toxic_text[sentences.text]
    is_first = _first_occurrence_mask(sentences, in_toxic_text)
    word_scores, significance_threshold = _score_words(
        sentences, is_first & in_toxic_text, is_first & ~in_toxic_text
    )
    sentence_scores = sentences.maxima(word_scores)
    # Nothing is significant in a very small sample, so lower the threshold to one that most toxic texts reach.
    threshold = min(
        significance_threshold,
        np.median(sentences.text_maxima(sentence_scores, 0)[is_toxic_text]) * 2 / 3,
    )
    is_only_sentence = np.bincount(sentences.text)[sentences.text] == 1
    toxic_indices = np.flatnonzero(
        is_first & in_toxic_text & (is_only_sentence | (sentence_scores >= threshold))
    )
    attributed_ids = [
        max(sentences.words_of(i), key=word_scores.__getitem__) for i in toxic_indices
    ]
    return LabelledSentences(
        toxic_indices,
        np.flatnonzero(is_first & ~in_toxic_text),
        np.array(attributed_ids, np.int64),
    )


def _first_occurrence_mask(
    sentences: TokenizedSentences, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Flag the first occurrence of each word set per label, so that duplicate documents do not inflate the counts."""
    word_hashes = np.random.default_rng(0).integers(
        1 << 56, size=len(sentences.vocabulary)
    )
    is_first = np.zeros(len(in_toxic_text), bool)
    is_first[
        np.unique(2 * sentences.sums(word_hashes) + in_toxic_text, return_index=True)[1]
    ] = True
    return is_first


def _score_words(
    sentences: TokenizedSentences, toxic_mask: np.ndarray, clean_mask: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each word's log-likelihood ratio (toxic vs. neutral) and the significance threshold.

    The top-scoring n-gram propagates its score to the words containing it, which are then excluded from the counts of
    their other n-grams. This avoids flagging a harmless word just because it shares a syllable with an insult.
    """
    word_ids, ngram_ids = _extract_char_ngrams(sentences.vocabulary)
    toxic_counts = _document_frequencies(sentences, toxic_mask)
    clean_counts = _document_frequencies(sentences, clean_mask)
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    word_scores = _log_likelihood_ratio(toxic_counts, clean_counts, toxic_prior)
    threshold = np.log(
        (ngram_ids.max(initial=0) + len(word_scores)) / _FALSE_DISCOVERY_PROBABILITY
    )
    while len(word_ids):
        ngram_scores = _log_likelihood_ratio(
            np.bincount(ngram_ids, toxic_counts[word_ids]),
            np.bincount(ngram_ids, clean_counts[word_ids]),
            toxic_prior,
        )
        matched = word_ids[ngram_ids == ngram_scores.argmax()]
        word_scores[matched] = np.maximum(word_scores[matched], ngram_scores.max()) * (
            word_scores[matched] > 0
        )
        remaining = (ngram_scores[ngram_ids] >= threshold / 2) & ~np.isin(
            word_ids, matched
        )
        word_ids = word_ids[remaining]
        ngram_ids = np.unique(ngram_ids[remaining], return_inverse=True)[1]
    return word_scores, threshold


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return log-likelihood ratios, or zero where the contrast is below ``_MIN_CONTRAST`` regardless of significance.

    ``toxic_prior`` is the fraction of all occurrences that are in toxic texts.
    """
    totals = np.maximum(toxic_counts + clean_counts, 1)
    ratio = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (totals * toxic_prior))
    ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (totals * (1 - toxic_prior))
    )
    return ratio * (
        toxic_counts / toxic_prior >= _MIN_CONTRAST * clean_counts / (1 - toxic_prior)
    )


def _document_frequencies(
    sentences: TokenizedSentences, mask: np.ndarray
) -> np.ndarray:
    """Count the texts containing each word, considering only the sentences selected by ``mask``."""
    selected = sentences.take(np.flatnonzero(mask))
    vocab_size = len(sentences.vocabulary)
    return np.bincount(
        np.unique(
            selected.text[offsets_to_row_indices(selected.bounds)] * vocab_size
            + selected.words
        )
        % vocab_size,
        minlength=vocab_size,
    )


def _extract_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word IDs and character n-gram IDs. Both word boundaries count as characters."""
    chars, lengths = code_points(vocabulary)
    counts = np.maximum(lengths + 3 - _CHAR_NGRAM_LENGTH, 0)
    starts = ranges(lengths_to_offsets(lengths + 1)[:-1], counts)
    hashes = np.zeros(len(starts), np.int64)
    for i in range(_CHAR_NGRAM_LENGTH):
        hashes = hashes * _HASH_BASE + chars[starts + i]
    return (
        offsets_to_row_indices(lengths_to_offsets(counts)),
        np.unique(hashes, return_inverse=True)[1],
    )
