"""Convert sentence-level SVM margins into a calibrated toxicity probability for each text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dialweave.llm.toxicity.labelling import LabelledSentences, label_sentences
from dialweave.llm.toxicity.sentences import (
    NOOP_TOKEN_MERGER,
    TokenizedSentences,
    TokenMerger,
    tokenize_sentences,
)
from dialweave.llm.toxicity.svm import SentenceSvm, SvmSettings

# Unobfuscated insults lie far beyond the margin. Without a cap, obfuscated ones would score low by comparison.
_MAX_WORD_CONTRIBUTION = 1
# Weight of the maximum margin relative to the sum over toxic words. This term also ranks texts with no toxic words.
_MAX_SCORE_WEIGHT = 0.5
_CALIBRATION_STEPS = 50
_CALIBRATION_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with Platt scaling (Platt, 1999) over each text's margins.

    Calibration uses the highest sentence margin and the toxic words across all sentences, so surrounding clean text
    does not dilute the score. If the training data lacks either class, ``svm`` is None and every text scores zero.
    """

    svm: SentenceSvm | None = None
    calibration: np.ndarray | None = None
    splicer: TokenMerger = NOOP_TOKEN_MERGER

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        settings: SvmSettings = SvmSettings(),
    ) -> ToxicityModel:
        """Fit the model on labelled texts, which may be single sentences or whole documents."""
        sentences = tokenize_sentences(texts)
        if len(np.unique(is_toxic[sentences.text])) < 2:
            return cls()
        labelled = label_sentences(sentences, is_toxic)
        svm = SentenceSvm.fit(sentences, labelled, settings)
        features = _build_calibration_features(
            sentences, svm.word_margins(sentences.vocabulary)
        )
        return cls(
            svm,
            _fit_logistic_regression(features, is_toxic),
            _build_token_merger(sentences, labelled),
        )

    def scores(
        self, texts: pa.Array, margin_fn: Callable[[pa.Array], np.ndarray] | None = None
    ) -> np.ndarray:
        """Return each text's toxicity probability. ``margin_fn`` overrides ``svm.word_margins``, e.g. for caching."""
        if self.svm is None:
            return np.zeros(len(texts))
        sentences = tokenize_sentences(texts, self.splicer)
        margins = np.asarray((margin_fn or self.svm.word_margins)(sentences.vocabulary))
        return _sigmoid(
            _build_calibration_features(sentences, margins) @ self.calibration
        )


def _build_token_merger(
    sentences: TokenizedSentences, labelled: LabelledSentences
) -> TokenMerger:
    clean_word_ids, counts = np.unique(
        sentences.take(labelled.clean).words, return_counts=True
    )
    frequencies = dict(
        zip(
            sentences.vocabulary.take(clean_word_ids).to_pylist(),
            (counts / counts.sum()).tolist(),
        )
    )
    return TokenMerger(
        sentences.vocabulary.take(np.unique(labelled.blamed)).to_pylist(), frequencies
    )


def _build_calibration_features(
    sentences: TokenizedSentences, word_margins: np.ndarray
) -> np.ndarray:
    """Return one row per text with its raw toxicity score and an intercept term."""
    margin_sums = np.bincount(
        sentences.text,
        sentences.sums(word_margins.clip(0, _MAX_WORD_CONTRIBUTION)),
        sentences.text_count,
    )
    max_margins = sentences.text_maxima(sentences.maxima(word_margins), -1).clip(
        max=_MAX_WORD_CONTRIBUTION
    )
    return np.column_stack(
        [
            np.log1p(margin_sums) + _MAX_SCORE_WEIGHT * max_margins,
            np.ones(sentences.text_count),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Newton's method. The L2 penalty keeps the weights finite on separable data."""
    penalty = _CALIBRATION_L2_PENALTY * np.eye(features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(_CALIBRATION_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return weights
