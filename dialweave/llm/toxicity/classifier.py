"""Train the toxicity model on a bounded sample of labelled documents and score a corpus with it."""

from __future__ import annotations

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, row_number, xxhash64

from dialweave.llm.common.batches import apply_text_udf, sanitize_text
from dialweave.llm.common.words import WordCache
from dialweave.llm.toxicity.model import ToxicityModel
from dialweave.llm.toxicity.svm import SentenceSvm, SvmSettings

THRESHOLD = 0.7

# Texts larger than this fraction of the sample's byte budget are sampled last, from whatever budget remains.
_LONG_TEXT_FRACTION = 1 / 32


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 2000,
    max_bytes: int = 6 << 20,
    settings: SvmSettings = SvmSettings(),
) -> ToxicityModel:
    """Train a model on the ``docs`` that ``labels`` marks as 1 (toxic) or 0 (clean).

    The model is fitted on the driver, using at most ``max_documents`` untruncated texts and ``max_bytes`` in total per
    class. Documents are sampled by id hash, with very long texts last. Null ids and null labels are ignored, and an id
    with both labels is treated as toxic. If either class has no examples, a warning is issued and the model scores
    everything as zero.
    """
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") == 1).alias("toxic")
    ).dropna()
    sample = (
        _sample_training_data(texts, valid_labels, max_documents, max_bytes)
        .toArrow()
        .sort_by([("draw", "ascending")])
    )
    model = ToxicityModel.fit(
        sample["text"].combine_chunks(), np.array(sample["toxic"], bool), settings
    )
    if model.svm is None:
        warnings.warn(
            "no toxicity model was learned: it takes both toxic and clean texts",
            stacklevel=2,
        )
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the row's full text. Null or empty text, or text with no letters, is scored as if all its
    sentences were clearly clean. Duplicate rows are each scored, and empty input returns no rows. No shuffle is
    needed. Texts are not chunked, so a task needs many times a text's size in memory.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (model, WordCache(partial(_word_margins, model.svm)))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model, word_cache = broadcast_state.value
        return pa.array(local_model.scores(texts, word_cache))

    scored = docs.withColumn(
        "score", apply_text_udf(docs, text_column, score_batch, "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _word_margins(svm: SentenceSvm, words: pa.Array) -> pa.Array:
    return pa.array(svm.word_margins(words))


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a bounded sample of each class. Ids are selected first so that only the sampled texts are shuffled."""
    labelled_ids = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    toxic, clean = (
        labelled_ids.filter(col("toxic") == label).orderBy(xxhash64("id"))
        for label in (True, False)
    )
    sampled_ids = toxic.limit(max_documents).union(clean.limit(max_documents))
    candidates = (
        texts.join(broadcast(sampled_ids), "id")
        .filter(octet_length("text") <= max_bytes)
        .distinct()
    )
    class_window = Window.partitionBy("toxic").orderBy(
        octet_length("text") > max_bytes * _LONG_TEXT_FRACTION, "draw"
    )
    ranked = candidates.withColumn("draw", xxhash64("id", "text")).select(
        *("text", "toxic", "draw"),
        row_number().over(class_window).alias("documents"),
        F.sum(octet_length("text")).over(class_window).alias("bytes"),
    )
    return ranked.filter(
        (col("documents") <= max_documents) & (col("bytes") <= max_bytes)
    )
