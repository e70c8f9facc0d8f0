"""Full-table queries that run each operator with production parameters, given a session and the input folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from dialweave.llm.common.vectors import quantize_vector
from dialweave.llm.common.words import normalize_whitespace, word_count
from dialweave.llm.credentials.rules import STRONG_RULES
from dialweave.llm.credentials.scan import find_secrets
from dialweave.llm.dedup.embeddings import find_near_duplicate_vectors
from dialweave.llm.dedup.simhash import find_near_duplicate_texts
from dialweave.llm.dedup.substrings import remove_repeated_passages
from dialweave.llm.extraction.pages import extract_main_text
from dialweave.llm.mining.negatives import mine_hard_negatives
from dialweave.llm.mixing.sampling import mix_sources
from dialweave.llm.mixing.targets import assign_cyclic_weights
from dialweave.llm.packing.sequences import pack_pieces
from dialweave.llm.packing.tokens import TokenEncoder, tokenize_into_pieces
from dialweave.llm.scoring.language_model import LanguageModel
from dialweave.llm.search import quantize_embeddings, top_matches
from dialweave.llm.sharding import assign_shuffled_shards
from dialweave.llm.toxicity.classifier import score_toxicity, train_toxicity
from dialweave.llm.whitening.model import WhiteningModel

SQL_FOLDER = Path(__file__).parent / "sql"

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's direct links and near-duplicate group, at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product after quantization."""
    quantized = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=256)
    return top_matches(
        quantized.filter(col("id") % 50 == 0), quantized, k=5
    ).withColumnRenamed("id", "vec_id")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicate_texts(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards, with its byte size (plus newline) and checksum.

    ``law`` is the balancing criterion, here row count. ``grown_shard`` is null because adding a ninth shard would
    reassign all rows. Null text is treated as empty, with size 1 and checksum 0.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shuffled_shards(docs.withColumn("law", lit("rows")), shards=8)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (one of three)."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, toxicity_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained without the ``held_out`` fold (one of seven)."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, folds=7)
    scores = LanguageModel.train(docs.filter(~held_out), order=4).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus counts and a digest of the strong-rule findings."""
    strong_kinds = [rule.kind for rule in STRONG_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in a training sequence, with a checksum in place of its token ids."""
    pieces = tokenize_documents(read_table(spark, folder, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words (``taken``) each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
        size=col("size"),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    docs = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=35
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("kept_text"), 256).alias("kept_sha256"),
    )


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, mine five positives with three negatives each, at 50% to 95% of the positive's score.

    To simulate label noise, every seventh vector is assigned the next of the ten labels.
    """
    vec_id = col("vec_id")
    label = col("label").cast("bigint")
    vectors = read_table(spark, folder, "embeddings").select(
        vec_id,
        quantize_vector(col("embedding"), scale=256).alias("embedding"),
        when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
    )
    return mine_hard_negatives(vectors, is_anchor=vec_id % 50 == 0)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's first 16 whitened components, after quantizing to integers with a large offset.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    The job fails if a quantized component itself overflows 64 bits.
    """
    quantized = quantize_vector(col("embedding"), scale=64, offset=1_000_000)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    model = WhiteningModel.fit(vectors, components=16)
    count = lit(model.count).cast("bigint")
    totals = lit(model.totals).cast("array<bigint>")
    centered = zip_with(
        "embedding",
        totals,
        lambda x, total: try_subtract(try_multiply(count, x), total),
    )
    deviation = aggregate(
        centered, lit(0).cast("bigint"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = model.apply(vectors).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces with the production tokenizer, whose folder defaults to ``$TOKENIZER_DIR``."""
    encoder = TokenEncoder(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    return tokenize_into_pieces(docs, encoder, SEQUENCE_LENGTH, END_ID)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
