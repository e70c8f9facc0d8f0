"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression assigns an anchor to each word window, and consecutive windows with the same anchor form a span. Only
spans are shuffled, and there are about ten times fewer spans than words. A window can be a duplicate only if its
anchor is shared. If all spans with that anchor are identical, all their windows are duplicates. Otherwise, one copy of
each distinct span is expanded into windows to find those that occur only once.

All counts use partial aggregation, so even a passage in a third of all documents causes no skew or pair explosion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    first,
    struct,
    xxhash64,
)

from dialweave.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    ranges,
)
from dialweave.llm.common.batches import make_arrow_udf, iter_text_slices, sanitize_text
from dialweave.llm.common.shuffles import eager_shuffle_cleanup
from dialweave.llm.common.words import split_words
from dialweave.llm.dedup.recompression import anchors, hash_windows, word_symbols
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import materialize_table
from dialweave.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

# Documents are keyed by hashes of both id and text, so ids may be duplicated or null.
_DOCUMENT_KEY_COLUMNS = ["tag", "digest"]
_SPAN_SCHEMA = (
    "tag bigint, digest bigint, anchor bigint, name bigint, first int, windows int"
)
_WINDOW_SCHEMA = (
    "tag bigint, digest bigint, anchor bigint, name bigint, first int, copies bigint"
)
_OUTPUT_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"
_WINDOW_BATCH_SIZE = 1 << 16


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages, adding ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to every row.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, in the same
    or any other document. Every occurrence is removed, including the first. Whitespace after a removed word is dropped
    too, and all other text is unchanged. Words are compared exactly, and windows by two 64-bit hashes.
    ``removed_spans`` holds word offsets with an exclusive end.

    Null text is treated as empty, and text shorter than one window is unchanged. Duplicate rows count as repeats of
    each other, and a null id is treated like any other id. Empty input returns no rows. Existing columns with the same
    names as the four output columns are replaced. Text of any length is compressed in slices, but must fit in a task's
    memory many times over.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs_df.sparkSession
    text = sanitize_text(text_column)
    ship_library(spark)
    key_columns = [xxhash64(id_column).alias("tag"), xxhash64(text).alias("digest")]
    with eager_shuffle_cleanup(spark):
        candidates_df = _find_duplicate_candidates(
            docs_df.select(*key_columns, text.alias("text")), window
        )

    row = col("row")
    marked_df = docs_df.select(*key_columns, struct("*").alias("row")).join(
        candidates_df, _DOCUMENT_KEY_COLUMNS, "left"
    )
    dedup_udf = make_arrow_udf(
        spark, partial(_remove_duplicates_batch, window=window), _RESULT_SCHEMA
    )
    result = dedup_udf(
        struct(sanitize_text(f"row.{text_column}").alias("text"), "suspects", "singles")
    )
    passthrough_columns = [
        row[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return marked_df.select(row, result.alias("outcome")).select(
        *passthrough_columns, "outcome.*"
    )


def _find_duplicate_candidates(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each document's spans with a shared anchor (``suspects``) and their unique windows (``singles``)."""
    spans_df, _ = materialize_table(
        texts_df.mapInArrow(partial(_extract_spans, window=window), _SPAN_SCHEMA),
        "stretches",
    )
    anchor_stats_df = spans_df.groupBy("anchor").agg(
        count("*").alias("copies"), (F.min("name") != F.max("name")).alias("varied")
    )
    shared_anchors = LookupTable(
        anchor_stats_df.filter(col("copies") > 1).drop("copies"),
        "anchor",
        may_broadcast=False,
    )
    candidates_df, _ = materialize_table(shared_anchors.attach(spans_df), "suspects")
    unique_windows_df, _ = materialize_table(
        _find_unique_windows(candidates_df.filter("varied"), texts_df, window),
        "single-windows",
    )
    combined_df = candidates_df.select(
        *_DOCUMENT_KEY_COLUMNS, struct("first", "windows").alias("suspect")
    ).unionByName(unique_windows_df, allowMissingColumns=True)
    aggregations = [
        collect_set("suspect").alias("suspects"),
        collect_list("first").alias("singles"),
    ]
    return materialize_table(
        combined_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(*aggregations), "marks"
    )[0]


def _find_unique_windows(
    spans_df: DataFrame, texts_df: DataFrame, window: int
) -> DataFrame:
    """Return the document key and ``first`` word offset of each window that occurs exactly once in ``spans_df``."""
    location_aggs = [
        first(name).alias(name) for name in (*_DOCUMENT_KEY_COLUMNS, "first")
    ]
    span_counts_df = spans_df.groupBy("anchor", "name", "windows").agg(
        count("*").alias("copies"), *location_aggs
    )
    # The copy chosen to represent each distinct span is nondeterministic, so materialize it before downstream use.
    distinct_spans_df, _ = materialize_table(span_counts_df, "stretch-kinds")
    spans_agg = collect_list(struct("first", "windows", "anchor", "copies")).alias(
        "stretches"
    )
    texts_with_spans_df = texts_df.join(
        distinct_spans_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(spans_agg),
        _DOCUMENT_KEY_COLUMNS,
    )
    windows_df = texts_with_spans_df.mapInArrow(
        partial(_extract_windows, window=window), _WINDOW_SCHEMA
    )
    window_counts_df = windows_df.groupBy("anchor", "name").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return window_counts_df.filter(col("copies") == 1).select(
        *_DOCUMENT_KEY_COLUMNS, "first"
    )


def _extract_spans(batches: Batches, window: int) -> Batches:
    """Yield the spans of each text. ``name`` is the sum of a span's window hashes, so equal values mean equal windows."""
    for batch in _slice_batches(batches):
        words = split_words(batch["text"])
        symbols = word_symbols(words.values)
        doc_offsets = words.offsets.to_numpy()
        all_starts = ranges(
            doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - window + 1, 0)
        )
        for offset in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
            starts = all_starts[offset : offset + _WINDOW_BATCH_SIZE]
            chunk_symbols = symbols[starts[0] : starts[-1] + window]
            chunk_starts = starts - starts[0]
            anchor_hashes, positions = anchors(chunk_symbols, chunk_starts, window)
            span_starts = np.flatnonzero(
                np.append(
                    True,
                    (anchor_hashes[1:] != anchor_hashes[:-1])
                    | (positions[1:] != positions[:-1]),
                )
            )
            span_hashes = np.add.reduceat(
                hash_windows(chunk_symbols, window)[chunk_starts], span_starts
            )
            columns = _build_location_columns(
                batch,
                doc_offsets,
                starts[span_starts],
                anchor_hashes[span_starts],
                span_hashes,
            )
            yield pa.record_batch(
                columns
                | {"windows": np.diff(span_starts, append=len(starts)).astype(np.int32)}
            )


def _extract_windows(batches: Batches, window: int) -> Batches:
    """Expand the spans in each text's ``stretches`` column into one row per window."""
    for batch in _slice_batches(batches):
        words, spans = split_words(batch["text"]), batch["stretches"].flatten()
        doc_offsets = words.offsets.to_numpy()
        starts, counts = _span_starts_and_window_counts(batch["stretches"], doc_offsets)
        lengths = counts + window - 1
        symbols = word_symbols(words.values.take(ranges(starts, lengths)))
        window_hashes = hash_windows(symbols, window)[
            ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        anchor_hashes, copies = (
            np.repeat(spans.field(name).to_numpy(), counts)
            for name in ("anchor", "copies")
        )
        yield pa.record_batch(
            _build_location_columns(
                batch, doc_offsets, ranges(starts, counts), anchor_hashes, window_hashes
            )
            | {"copies": copies}
        )


def _remove_duplicates_batch(marked: pa.StructArray, window: int) -> pa.StructArray:
    return pa.concat_arrays(
        [
            _remove_duplicate_windows(*marked[row_slice].flatten(), window)
            for row_slice in iter_text_slices(marked.field("text"))
        ]
    )


def _remove_duplicate_windows(
    texts: pa.Array,
    candidate_spans: pa.ListArray,
    unique_windows: pa.ListArray,
    window: int,
) -> pa.StructArray:
    """Remove the words covered by any window in ``candidate_spans`` that is not listed in ``unique_windows``."""
    text_bytes, byte_offsets, word_starts = _compute_word_offsets(texts)
    doc_offsets = np.searchsorted(word_starts, byte_offsets)
    is_duplicate = np.zeros(len(word_starts), bool)
    is_duplicate[
        ranges(*_span_starts_and_window_counts(candidate_spans, doc_offsets))
    ] = True
    unique_starts, unique_offsets = flatten_lists(unique_windows.fill_null([]))
    is_duplicate[
        doc_offsets[offsets_to_row_indices(unique_offsets)] + unique_starts
    ] = False

    duplicate_starts = np.flatnonzero(is_duplicate)
    doc_indices = np.searchsorted(doc_offsets, duplicate_starts, "right") - 1
    is_span_start = (np.diff(duplicate_starts, prepend=0) > window) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    doc_indices = doc_indices[is_span_start]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_offsets)))

    byte_lengths = (
        np.minimum(
            np.append(word_starts, len(text_bytes))[ends], byte_offsets[doc_indices + 1]
        )
        - word_starts[starts]
    )
    kept_bytes = np.delete(text_bytes, ranges(word_starts[starts], byte_lengths))
    kept_offsets = (
        byte_offsets - lengths_to_offsets(byte_lengths)[span_offsets]
    ).astype(np.int32)
    kept_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)
    )
    removed_counts = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    return pa.StructArray.from_arrays(
        [
            np.diff(doc_offsets),
            removed_counts,
            to_list_array(spans, span_offsets),
            kept_texts,
        ],
        _OUTPUT_COLUMNS,
    )


def _compute_word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the byte offsets of the texts, and the starting byte offset of each word."""
    joined = pc.binary_join(
        to_list_array(texts, np.array([0, len(texts)])), pa.scalar("", texts.type)
    )[0]
    text_bytes = np.frombuffer(joined.as_buffer(), np.uint8)
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_space = (text_bytes == ord(" ")) | (
        (text_bytes >= ord("\t")) & (text_bytes <= ord("\r"))
    )
    follows_boundary = np.append(True, is_space)
    follows_boundary[byte_offsets] = True
    return text_bytes, byte_offsets, np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _span_starts_and_window_counts(
    spans: pa.ListArray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's starting word offset within the batch and its number of windows."""
    flat_spans = spans.flatten()
    spans_per_doc = spans.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(doc_offsets[:-1], spans_per_doc)
        + flat_spans.field("first").to_numpy(),
        flat_spans.field("windows").to_numpy(),
    )


def _build_location_columns(
    batch: pa.RecordBatch,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    anchor_hashes: np.ndarray,
    content_hashes: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Build the columns common to span and window rows. ``starts`` are word offsets within the whole batch."""
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    relative_starts = (starts - doc_offsets[doc_indices]).astype(np.int32)
    key_columns = {
        name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY_COLUMNS
    }
    return key_columns | {
        "anchor": anchor_hashes.view(np.int64),
        "name": content_hashes.view(np.int64),
        "first": relative_starts,
    }


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )
