"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Every stage except the
last preserves its input columns, regardless of how any extra columns are named. All stages treat null text as empty,
process text of any length without truncation, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dialweave.llm import queries
from dialweave.llm.common.words import word_count
from dialweave.llm.credentials.scan import redact_secrets
from dialweave.llm.dedup.simhash import drop_near_duplicate_texts
from dialweave.llm.mixing.sampling import mix_sources, explode_copies
from dialweave.llm.mixing.targets import assign_cyclic_weights
from dialweave.llm.packing.sequences import pack_pieces
from dialweave.llm.toxicity.classifier import score_toxicity, train_toxicity
from dialweave.scratch import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it predicts to be toxic.

    Empty texts are kept, and duplicate rows get the same prediction. Training requires both toxic and clean labelled
    documents; if either class is missing, a warning is emitted and all rows are kept.
    """
    model = train_toxicity(docs, queries.toxicity_training_labels(spark, sf_dir))
    return (
        score_toxicity(_select_with_row_struct(docs, "text"), model)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Identical rows are reduced to one, and all texts without words form a single group. Null ids sort last.
    """
    return drop_near_duplicate_texts(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every document and update ``n_chars`` if that column exists.

    No rows are dropped. Rows without credentials pass through unchanged, including nulls and duplicates.
    """
    redacted_df = redact_secrets(_select_with_row_struct(docs, "text"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("redacted"), F.length("text")).otherwise(col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", length)
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Upsampled copies keep their original ids. A null source is treated as its own source. Empty texts, duplicate rows
    and rows with a null id are each sampled at their source's rate. Sources with no words are dropped.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    sized_df = _select_with_row_struct(
        docs, "doc_id", "source", word_count("text").alias("size")
    )
    return explode_copies(
        mix_sources(
            sized_df, weights, max_repeats=queries.MAX_REPEATS, size=col("size")
        )
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    An empty text yields a single-token chunk. The ``copy`` column distinguishes the chunks of duplicate documents, and
    copies created by the mixing stage are never packed into the same sequence.
    """
    return pack_pieces(
        queries.tokenize_documents(docs),
        queries.SEQUENCE_LENGTH,
        most_copies=queries.MAX_REPEATS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_credentials),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the full input as a ``row`` struct, avoiding name collisions with columns added later."""
    return docs.select(*columns, struct("*").alias("row"))
