"""A byte-level PPM model pretrained on a corpus, with an add-one smoothed unigram word model as its baseline.

Counts are not sampled or pruned, so they grow with the corpus and are stored in a table. Scoring broadcasts a bounded
number of the most frequent tokens and n-grams, which resolves most lookups map-side. The remaining keys are looked up
with a join. Scores do not depend on the broadcast cutoff.

The full trie is never held in one process. Its top levels (the trunk) are broadcast to all tasks and have at most
256 ** 3 n-grams. In the three deepest levels, each branch is split into subtrees by one more context byte, and the
subtrees are hash-partitioned into bundles. A task builds its bundle's trie from the subtrees' n-grams and the counts
at their parent nodes (at most 256 per parent).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from dialweave.llm.common.batches import apply_text_udf, sanitize_text
from dialweave.llm.scoring import tallies
from dialweave.llm.scoring.ppm import ContextTrie, low_bytes_mask
from dialweave.operators.skew import salted_join
from dialweave.scratch import materialize_table
from dialweave.session import get_shuffle_partitions
from dialweave.shipping import ship_library

_BRANCH_LEVELS = 3
_NGRAMS_PER_BUNDLE = 1 << 18
_BUNDLES_PER_TASK = 8
_MAX_COMMON_TOKEN_LENGTH = 64
# Histogram bands per doubling of the count, used to find the most frequent keys without sorting them.
_BANDS = 8


class _CountStats(NamedTuple):
    """Token or n-gram statistics: total occurrences, distinct keys, and the minimum count for a key to be common."""

    total: int
    distinct: int
    common_from: int


@dataclass(frozen=True)
class LanguageModel:
    """A count-based model. ``counts`` has one ``count`` per distinct ``token`` or ``gram``; the other key is null."""

    counts: DataFrame
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, *, text_column: str = "text"
    ) -> LanguageModel:
        """Count tokens and n-grams (``order`` context bytes) over all full texts in one pass, including duplicates."""
        if not 1 <= order <= 5:
            raise ValueError("order must be from 1 to 5")
        ship_library(docs.sparkSession)
        texts = docs.select(sanitize_text(text_column).alias("text"))
        partials = texts.mapInArrow(
            partial(tallies.partial_counts, order=order), tallies.COUNTS_SCHEMA
        )
        counts, _ = materialize_table(
            partials.groupBy("token", "gram").agg(F.sum("count").alias("count")),
            "model-counts",
        )
        return cls(counts, order)

    def score(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        common_keys: int = 1 << 18,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        Tokens are the ASCII-lowercased words plus an end token; known tokens are those seen in training. Both scores
        are log10 probabilities: ``base_score`` under the word model, and ``score`` under the byte model, applied to
        the space-joined words and the end marker. Null or blank text has only the end token. Duplicate rows and rows
        with null ids are scored independently. A model trained on no data gives every byte a probability of 1/256.
        Long texts are processed in chunks split at word boundaries. Empty input returns no rows.

        At most ``common_keys`` tokens and as many n-grams are broadcast. This limit does not affect the result.
        """
        token_stats, ngram_stats = self._censuses(common_keys)
        shared_trie = docs.sparkSession.sparkContext.broadcast(self._trunk())
        tally = self._tally(docs, text_column, token_stats, ngram_stats, shared_trie)
        keyed = docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_column).alias("id"),
            tally,
        )
        partial_scores, _ = materialize_table(
            keyed.select("row", "id", "tally.*"), "tallies"
        )

        rare_sums = self._rare_sums(partial_scores, ngram_stats, shared_trie)
        joined = partial_scores.join(rare_sums, "row", "left").fillna(
            0, rare_sums.columns
        )
        log_denominator = math.log10(token_stats.total + token_stats.distinct + 1)
        return joined.select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            lit(token_stats.total).cast("bigint").alias("train_tokens"),
            (
                col("log_counts")
                + col("rare_log_counts")
                - col("n_tokens") * log_denominator
            ).alias("base_score"),
            (col("score") + col("rare_score")).alias("score"),
        )

    def _counts_of(self, kind: str) -> DataFrame:
        return self.counts.filter(col(kind).isNotNull()).select(
            col(kind).alias("key"), "count"
        )

    def _censuses(self, common_keys: int) -> tuple[_CountStats, _CountStats]:
        band = floor(log2("count") * _BANDS)
        aggregates = (
            F.min("count").alias("least"),
            count("*").alias("keys"),
            F.sum("count").alias("total"),
        )
        bands = (
            self.counts.groupBy(isnull("gram").alias("is_token"), band)
            .agg(*aggregates)
            .collect()
        )
        token_bands, ngram_bands = (
            [band for band in bands if band.is_token == is_token]
            for is_token in (True, False)
        )
        return _compute_count_stats(token_bands, common_keys), _compute_count_stats(
            ngram_bands, common_keys
        )

    @property
    def _trunk_levels(self) -> int:
        return max(self.order + 1 - _BRANCH_LEVELS, 1)

    def _trunk(self) -> ContextTrie:
        truncated_key = col("key").bitwiseAND(low_bytes_mask(self._trunk_levels))
        ngrams, counts = (
            self._counts_of("gram")
            .groupBy(truncated_key)
            .sum("count")
            .toArrow()
            .columns
        )
        return ContextTrie().grown(
            ngrams.to_numpy(), counts.to_numpy(), self._trunk_levels - 1
        )

    def _priced(
        self, lookup_keys: DataFrame, ngram_stats: _CountStats, shared_trie: Broadcast
    ) -> DataFrame:
        """Return the log probability (``value``) of each n-gram (``key``) in the deduplicated ``lookup_keys``."""
        spark = lookup_keys.sparkSession
        order = self.order
        branch_depth = self._trunk_levels

        def score_bundle(bundle_counts: pa.Table, lookups: pa.Table) -> pa.Table:
            ngrams, counts, is_parent = (
                bundle_counts[name].to_numpy() for name in ("key", "count", "at_fork")
            )
            if not len(lookups):
                return pa.table({"key": lookups["key"], "value": np.zeros(0)})
            trie = shared_trie.value.grown(
                ngrams[is_parent], counts[is_parent], branch_depth
            )
            trie = trie.grown(ngrams[~is_parent], counts[~is_parent], order)
            return pa.table(
                {
                    "key": lookups["key"],
                    "value": trie.log10_chances(lookups["key"].to_numpy()),
                }
            )

        def get_context(length: int) -> Column:
            return shiftright("key", 8).bitwiseAND(low_bytes_mask(length))

        num_bundles = max(
            _BUNDLES_PER_TASK * get_shuffle_partitions(spark),
            ngram_stats.distinct // _NGRAMS_PER_BUNDLE,
        )
        bundle = pmod(xxhash64(get_context(branch_depth + 1)), lit(num_bundles)).alias(
            "bundle"
        )
        ngrams = self._counts_of("gram")
        branch = get_context(branch_depth).alias("branch")
        truncated_key = (
            col("key").bitwiseAND(low_bytes_mask(branch_depth + 1)).alias("key")
        )
        parent_counts = (
            ngrams.groupBy(truncated_key)
            .agg(F.sum("count").alias("count"))
            .select("*", branch)
        )
        branch_bundles = (
            ngrams.select("key")
            .union(lookup_keys.select("key"))
            .select(branch, bundle)
            .distinct()
        )
        replicated = parent_counts.join(branch_bundles, "branch").drop("branch")
        all_counts = ngrams.select("*", bundle, lit(False).alias("at_fork")).union(
            replicated.select("*", lit(True))
        )
        ship_library(spark)
        lookups = lookup_keys.select("key", bundle).groupBy("bundle")
        return (
            all_counts.groupBy("bundle")
            .cogroup(lookups)
            .applyInArrow(score_bundle, "key bigint, value double")
        )

    def _tally(
        self,
        docs: DataFrame,
        text_column: str,
        token_stats: _CountStats,
        ngram_stats: _CountStats,
        shared_trie: Broadcast,
    ) -> Column:
        is_common = (col("count") >= token_stats.common_from) & (
            octet_length("key") <= _MAX_COMMON_TOKEN_LENGTH
        )
        common_tokens = (
            self._counts_of("token")
            .filter(is_common)
            .select("key", _log_count().alias("value"))
        )
        common_ngrams = (
            self._counts_of("gram")
            .filter(col("count") >= ngram_stats.common_from)
            .select("key")
        )
        scored_ngrams = self._priced(common_ngrams, ngram_stats, shared_trie)
        tables = [
            table.toArrow().combine_chunks() for table in (common_tokens, scored_ngrams)
        ]
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
        order = self.order

        def tally(texts: pa.Array) -> pa.Array:
            return tallies.tally(texts, order, *broadcast_tables.value)

        return apply_text_udf(
            docs, text_column, tally, tallies.TALLY_TYPE, tallies.SLICE_BYTES
        ).alias("tally")

    def _rare_sums(
        self,
        partial_scores: DataFrame,
        ngram_stats: _CountStats,
        shared_trie: Broadcast,
    ) -> DataFrame:
        """Sum each row's rare-key contributions. Joins are salted because a key rare in training may be hot here."""
        tokens, ngrams = (
            partial_scores.select("row", inline(name))
            for name in ("rare_tokens", "rare_grams")
        )
        token_scores = salted_join(tokens, self._counts_of("token"), "key").select(
            "row",
            col("times").alias("rare_known"),
            (col("times") * _log_count()).alias("rare_log_counts"),
        )
        ngram_scores = salted_join(
            ngrams,
            self._priced(ngrams.select("key").distinct(), ngram_stats, shared_trie),
            "key",
        ).select("row", (col("times") * col("value")).alias("rare_score"))
        combined = token_scores.unionByName(ngram_scores, allowMissingColumns=True)
        return combined.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in combined.columns[1:])
        )


def _log_count() -> Column:
    return log10(col("count") + 1)


def _compute_count_stats(bands: list[Row], common_keys: int) -> _CountStats:
    total = sum(band.total for band in bands)
    distinct, min_common_count = 0, total + 1
    for band in sorted(bands, key=lambda band: -band.least):
        distinct += band.keys
        if distinct <= common_keys:
            min_common_count = band.least
    return _CountStats(total, distinct, min_common_count)
