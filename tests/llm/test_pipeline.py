from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from dialweave.scratch import materialize_table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.llm.test_packing import reference_pieces, get_sequence_lengths
from tests.llm.test_toxicity import TRAINING_ROWS, make_labels_df
from tests.support import sort_rows

# The insults and the password are synthetic test data.
TEXT_WITH_SECRET = (
    f"{generate_text(700, 40)} password=made.up.1 {generate_text(701, 40)}"
)
SEEDED_DOCUMENTS = [
    (2001, f"{generate_text(702, 3000)} You pathetic idiot.", "web"),
    (2002, generate_text(703, 3000), "web"),
    (2003, generate_text(703, 3000), "books"),
    (2004, generate_text(703, 3000) + " more", "web"),
    (2005, TEXT_WITH_SECRET, "books"),
]


def write_tables(spark, folder, rows, labels):
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    docs_with_collisions = corpus.with_colliding_columns(docs).withColumns(
        dict.fromkeys(["score", "redacted", "size", "copy"], lit(-1))
    )
    docs_with_collisions.write.parquet(f"{folder}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and the output rows of each stage, keyed by stage name."""
    labelled = [(1000 + doc_id, text, label) for doc_id, text, label in TRAINING_ROWS]
    rows = (
        [(doc_id, text, "news") for doc_id, text, _ in labelled]
        + EDGE_CASE_DOCUMENTS
        + SEEDED_DOCUMENTS
    )
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labelled)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs, _ = materialize_table(stage(spark, docs, folder), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_toxicity_filter_removes_exactly_the_toxic_documents(outputs):
    toxic_ids = [1000 + doc_id for doc_id, _, label in TRAINING_ROWS if label] + [2001]
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(toxic_ids)


def test_deduplication_keeps_one_document_per_group(outputs):
    assert ids(outputs["toxicity"]) - ids(outputs["near_duplicates"]) == Counter(
        [2, 3, 6, 7, 2003, 2004]
    )
    assert (
        set(outputs["near_duplicates"])
        <= set(outputs["toxicity"])
        <= set(outputs["input"])
    )


def test_redaction_only_changes_document_with_secret(outputs):
    assert ids(outputs["secrets"]) == ids(outputs["near_duplicates"])
    (changed,) = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert changed.text == TEXT_WITH_SECRET.replace("password=made.up.1", "[REDACTED]")
    assert changed.n_chars == len(changed.text)


def test_mixing_upsamples_small_sources_without_modifying_rows(outputs):
    copies = Counter(outputs["mixing"])
    assert copies.keys() <= set(outputs["secrets"]) and max(copies.values()) == 3
    assert all(copies[row] == 3 for row in outputs["secrets"] if row.source == "books")


def test_every_copy_is_packed(outputs):
    expected = reference_pieces(
        [(row.doc_id, row.text) for row in outputs["mixing"]], 4096
    )
    assert sort_rows(row[:5] for row in outputs["packing"]) == sort_rows(expected)
    assert max(get_sequence_lengths(outputs["packing"])) <= 4096


def test_copies_are_numbered_and_never_share_a_sequence(outputs):
    pieces = [row for row in outputs["packing"] if row.doc_id != 9]
    assert len({(row.doc_id, row.piece, row.copy) for row in pieces}) == len(pieces)
    assert len({(row.doc_id, row.piece, row.sequence_id) for row in pieces}) == len(
        pieces
    )
    assert {row.copy for row in pieces} == {0, 1, 2}


def test_redaction_does_not_require_n_chars_column(spark):
    redacted = corpus_pipeline.redact_credentials(
        spark, make_documents_df(spark, [(1, "token=made.up.1", "web")]), ""
    )
    assert [tuple(row) for row in redacted.collect()] == [(1, "[REDACTED]", "web")]


def test_all_stages_except_packing_preserve_columns(outputs):
    assert (
        len(
            {
                tuple(rows[0].asDict())
                for name, rows in outputs.items()
                if name != "packing"
            }
        )
        == 1
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    with pytest.warns(UserWarning, match="no toxicity model"):
        assert (
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
            == []
        )
