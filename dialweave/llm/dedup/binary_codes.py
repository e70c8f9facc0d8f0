"""Binary quantization of randomly rotated unit vectors, with error bounds (RaBitQ; Gao and Long, 2024).

A code holds the sign bits of the rotated vector, which identify the nearest hypercube vertex. Its correction factor is
the inner product of the vector with that vertex. The vertex's inner product with a query vector, divided by the factor,
is an unbiased estimate of the true inner product. The query is quantized to four bits per dimension with stochastic
rounding, which keeps the estimate unbiased and reduces the inner product to four popcounts.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_NUM_BIT_PLANES = 4
_MIDDLE_LEVEL = (2**_NUM_BIT_PLANES - 1) / 2


def normalize_and_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalize non-zero vectors, pad them to a whole number of code words and apply a random rotation."""
    scaled = rescale_vectors(vectors)
    return (
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    ) @ _random_rotation_matrix(vectors.shape[1], seed)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale to avoid overflow or underflow when squaring.

    The scale factor is a power of two, so cosine similarities are preserved exactly.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class BinaryCodes(NamedTuple):
    """Quantized vectors, each with a row of 64-bit code ``words``, a correction factor and a 4-bit query encoding.

    The query encoding has a level from 0 to 15 per dimension, stored as four concatenated bit ``planes``. ``steps``
    holds each vector's quantization step size.
    """

    words: np.ndarray
    factors: np.ndarray
    planes: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray, seed: int) -> BinaryCodes:
        num_bits = rotated.shape[1]
        steps = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        levels = (
            rotated / steps[:, None]
            + _MIDDLE_LEVEL
            + np.random.default_rng(seed).random(num_bits)
        ).astype(np.uint8)
        planes = np.hstack(
            [_pack_bits(levels >> plane & 1) for plane in range(_NUM_BIT_PLANES)]
        )
        return cls(
            _pack_bits(rotated > 0),
            np.abs(rotated).sum(axis=1) / math.sqrt(num_bits),
            planes,
            steps,
        )

    @property
    def bits(self) -> int:
        return self.words.shape[1] * _WORD_BITS

    def take(self, rows: slice) -> BinaryCodes:
        return BinaryCodes(*(values[rows] for values in self))

    def estimates(self, queries: BinaryCodes) -> np.ndarray:
        """Return estimated cosine similarities, with one row per query and one column per encoded vector."""
        words = self.words.view(np.uint64)
        planes = queries.planes.view(np.uint64).reshape(
            -1, _NUM_BIT_PLANES, words.shape[1]
        )
        masked_sums = np.zeros((len(planes), len(words)), np.int32)
        for plane in reversed(range(_NUM_BIT_PLANES)):
            masked_sums <<= 1
            for word in range(words.shape[1]):
                masked_sums += np.bitwise_count(
                    planes[:, plane, word, None] & words[:, word]
                )
        level_sums = np.bitwise_count(planes).sum(axis=2) @ 2.0 ** np.arange(
            _NUM_BIT_PLANES
        )
        sign_sums = 2.0 * np.bitwise_count(words).sum(axis=1) - self.bits
        products = 2 * masked_sums.astype(np.float32) - np.add.outer(
            level_sums, _MIDDLE_LEVEL * sign_sums, dtype=np.float32
        )
        return products * np.divide.outer(
            queries.steps, self.factors * math.sqrt(self.bits), dtype=np.float32
        )

    def standard_errors(self, queries: BinaryCodes, cosine: float) -> np.ndarray:
        """Return an upper bound on each vector's standard error, for any query at the given cosine similarity."""
        code_variance = (
            (1 - cosine**2) * np.maximum(1 - self.factors**2, 0) / (self.bits - 1)
        )
        return np.sqrt(code_variance + queries.steps.max() ** 2 / 4) / self.factors


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimension: int, seed: int) -> np.ndarray:
    padded_dim = math.ceil(dimension / _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimension]).standard_normal(
            (padded_dim, dimension)
        )
    )
    return (q * np.sign(np.diag(r))).T
