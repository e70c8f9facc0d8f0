"""Sentence-level support vector machine using a Nyström approximation of the string kernel.

As in multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002), a sentence is a bag of words scored by its
most toxic word. A toxic sentence contributes its attributed word and obfuscations of it as positive examples, and a
clean sentence contributes all its words as negatives. The landmarks are the most frequent positives and the hardest
negatives. Kernel values, whitened by the landmark Gram matrix, feed a linear SVM (Williams and Seeger, 2001).
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialweave.llm.toxicity.kernel import LandmarkKernel
from dialweave.llm.toxicity.labelling import LabelledSentences
from dialweave.llm.toxicity.sentences import TokenizedSentences

# Words with at least this many attributions are augmented with character insertions during training.
_MIN_ATTRIBUTIONS_TO_AUGMENT = 3
# Placeholder for an arbitrary inserted character that matches no real letter.
_FILLER_CHAR = "_"
_TRAINING_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 2048
_NEWTON_STEPS = 100
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters.

    ``cost`` trades off errors against margin width. ``decay``, ``power`` and ``most_skipped`` configure the kernel.
    """

    toxic_landmarks: int = 192
    clean_landmarks: int = 128
    decay: float = 0.8
    power: int = 3
    most_skipped: int = 4
    cost: float = 10.0


@dataclass(frozen=True)
class SentenceSvm:
    """An SVM whose sentence margin is the maximum of its ``word_margins``. A positive margin indicates toxicity."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sentences: TokenizedSentences,
        labelled: LabelledSentences,
        settings: SvmSettings,
    ) -> SentenceSvm:
        """Fit on a sample of the clean words, then refit with hard negative mining.

        Only words near the decision boundary affect the model, so this avoids materializing features for the rest.
        """
        attributed_ids, counts = np.unique(labelled.blamed, return_counts=True)
        attributed_words = sentences.vocabulary.take(
            attributed_ids[np.argsort(-counts, kind="stable")]
        ).to_pylist()
        clean_words = sentences.vocabulary.take(
            np.setdiff1d(sentences.take(labelled.clean).words, attributed_ids)
        )
        frequent_words = attributed_words[
            : min(
                settings.toxic_landmarks,
                np.count_nonzero(counts >= _MIN_ATTRIBUTIONS_TO_AUGMENT),
            )
        ]
        obfuscations = pa.array(_generate_obfuscations(frequent_words), pa.string())
        toxic_words = pa.concat_arrays(
            [
                pa.array(attributed_words),
                obfuscations.filter(pc.invert(pc.is_in(obfuscations, clean_words))),
            ]
        )
        landmarks = toxic_words[: settings.toxic_landmarks].to_pylist()

        sample_indices = np.arange(len(clean_words))[
            :: max(1, len(clean_words) // _CLEAN_WORDS_PER_ROUND)
        ]
        model = cls._fit_once(
            toxic_words, clean_words.take(sample_indices), landmarks, settings
        )
        for round_index in range(1, _TRAINING_ROUNDS):
            ranked_negatives = np.argsort(
                -model.word_margins(clean_words), kind="stable"
            )
            sample_indices = np.union1d(
                sample_indices, ranked_negatives[:_CLEAN_WORDS_PER_ROUND]
            )
            if round_index == 1:
                landmarks += clean_words.take(
                    ranked_negatives[: settings.clean_landmarks]
                ).to_pylist()
            model = cls._fit_once(
                toxic_words, clean_words.take(sample_indices), landmarks, settings
            )
        return model

    def word_margins(self, words: pa.Array) -> np.ndarray:
        return self.kernel.project(words, self.weights) + self.bias

    @classmethod
    def _fit_once(
        cls,
        toxic_words: pa.Array,
        clean_words: pa.Array,
        landmarks: list[str],
        settings: SvmSettings,
    ) -> SentenceSvm:
        kernel = LandmarkKernel(
            landmarks, settings.decay, settings.power, settings.most_skipped
        )
        nystrom_map = compute_nystrom_map(kernel)
        labels = np.repeat([1.0, -1.0], [len(toxic_words), len(clean_words)])
        features = np.column_stack(
            [
                kernel.project(
                    pa.concat_arrays([toxic_words, clean_words]), nystrom_map
                ),
                np.ones(len(labels)),
            ]
        )
        *weights, bias = fit_squared_hinge(features, labels, settings.cost)
        return cls(kernel, nystrom_map @ weights, bias)


def compute_nystrom_map(kernel: LandmarkKernel) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to features whose inner products approximate the kernel."""
    gram = kernel.project(pa.array(kernel.landmarks), np.eye(len(kernel.landmarks)))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    usable = eigenvalues > _MIN_EIGENVALUE
    return eigenvectors[:, usable] / np.sqrt(eigenvalues[usable])


def fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using Newton's method in the primal (Chapelle, 2007)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ weights) < 1
        support_vectors = features[is_support]
        newton_weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / (2 * cost),
            support_vectors.T @ labels[is_support],
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(8)
            ),
            key=loss,
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-9):
            break
        weights = best_weights
    return weights


def _generate_obfuscations(words: Sequence[str]) -> list[str]:
    """Generate variants of each word by inserting a filler, a random letter, repeated letters or two fillers."""
    rng = random.Random(0)
    alphabet = sorted(set("".join(words)))
    splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word))]
    with_filler = [prefix + _FILLER_CHAR + suffix for prefix, suffix in splits]
    with_letters = [
        prefix + infix + suffix
        for prefix, suffix in splits
        for infix in (rng.choice(alphabet), prefix[-1] * 2)
    ]
    with_two_fillers = [
        word[:i] + _FILLER_CHAR + word[i:]
        for word in with_filler
        for i in [rng.randrange(1, len(word))]
    ]
    return [
        *with_filler,
        *(_FILLER_CHAR + word for word in words),
        *(word + _FILLER_CHAR for word in words),
        *with_letters,
        *with_two_fillers,
    ]
