import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dialweave.llm import queries
from dialweave.llm.toxicity.classifier import THRESHOLD, score_toxicity, train_toxicity
from dialweave.llm.toxicity.kernel import LandmarkKernel
from dialweave.llm.toxicity.labelling import label_sentences
from dialweave.llm.toxicity.model import ToxicityModel
from dialweave.llm.toxicity.sentences import tokenize_sentences
from dialweave.llm.toxicity.svm import (
    SvmSettings,
    compute_nystrom_map,
    fit_squared_hinge,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import tables_folder

# The offensive texts in this file are synthetic test data.
INSULTS = ["idiot", "moron", "stupid", "pathetic", "worthless"]
WORDS = st.text("abcé字", min_size=1, max_size=9)


def generate_toxic_text(seed, length, num_insults):
    words = generate_text(seed, length).split()
    rng = random.Random(seed)
    for insult in rng.choices(INSULTS, k=num_insults):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


TRAINING_ROWS = [
    (i, generate_toxic_text(i, 80, 2 if i % 4 == 0 else 0), int(i % 4 == 0))
    for i in range(400)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id bigint, toxic int"
    )


def fit_model(rows):
    return ToxicityModel.fit(
        pa.array([row[1] for row in rows]), np.array([row[2] for row in rows], bool)
    )


@pytest.fixture(scope="module")
def model():
    return fit_model(TRAINING_ROWS)


def reference_kernel(word, other_word, decay, power, max_skipped=3):
    def extract_features(text):
        weights = Counter()
        for indices in combinations(range(len(text)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= max_skipped:
                weights[tuple(text[i] for i in indices)] += decay**skipped
        return weights

    def dot(left, right):
        return sum(weight * right[key] for key, weight in left.items())

    left = extract_features(f" {word} ")
    right = extract_features(f" {other_word} ")
    return (dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5) ** power


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_sample_rows("labels", "sf0.01")
    }
    rows = queries.toxicity_scores(spark, tables_folder("sf0.01")).collect()
    assert len(rows) == len(corpus.read_sample_rows("documents", "sf0.01"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_held_out_labels_are_excluded_from_training(spark):
    training_labels = queries.toxicity_training_labels(
        spark, tables_folder("sf0.001")
    ).collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 3 for row in training_labels} == {
        0,
        2,
    }


@pytest.mark.parametrize(
    "insults",
    [
        "IDIOT, Moron!",
        "i d i o t and m o r o n",
        "s.t.u.p.i.d id*io-t",
        "stuuupid pathxetic",
        "wo7rthl_ess morxon idiott",
        "id iot and mo r on",
        "you,idiot you/moron",
    ],
)
def test_detects_obfuscated_insults(model, insults):
    assert (
        model.scores(
            pa.array([f"{generate_text(900, 55)} {insults} {generate_text(901, 50)}"])
        )[0]
        >= THRESHOLD
    )


def test_insult_score_is_independent_of_padding_length(model):
    padded = [
        f"{'id'.ljust(width - 3, '-')}iot and {'mo'.ljust(width - 3, '-')}ron"
        for width in (5, 24, 25, 60, 5000)
    ]
    assert (
        len(set(scores := model.scores(pa.array(padded)))) == 1
        and scores[0] >= THRESHOLD
    )


def test_held_out_recall_is_robust_to_obfuscation():
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in corpus.read_sample_rows("documents", "sf0.1")
    }
    rows = [
        (row["doc_id"], texts[row["doc_id"]], row["toxic"])
        for row in corpus.read_sample_rows("labels", "sf0.1")
    ]
    trained_model = fit_model([row for row in rows if row[0] % 3])
    rng = random.Random(0)
    insult_pattern = re.compile(
        rf"(?i)\b({'|'.join(INSULTS)}|trash|disgusting|clown|loser|scum)\b"
    )

    def predict(batch):
        return trained_model.scores(pa.array(batch)) >= THRESHOLD

    def make_char_inserter(characters):
        return (
            lambda match: match[0][: (pos := rng.randrange(1, len(match[0])))]
            + rng.choice(characters)
            + match[0][pos:]
        )

    assert (
        predict(
            [text for doc_id, text, toxic in rows if not doc_id % 3 and not toxic]
        ).mean()
        < 0.02
    )
    toxic_texts = [
        text
        for doc_id, text, toxic in rows
        if not doc_id % 3 and toxic and insult_pattern.search(text)
    ]
    true_positives = np.array(toxic_texts)[predict(toxic_texts)].tolist()
    assert len(true_positives) > 50
    for obfuscation in (
        make_char_inserter(string.ascii_lowercase),
        make_char_inserter(" "),
        r"you,\1",
    ):
        assert (
            predict(
                [insult_pattern.sub(obfuscation, text) for text in true_positives]
            ).mean()
            >= 0.9
        )


def test_scores_match_reference_svm_evaluation(model):
    def compute_margin(word):
        settings, svm = SvmSettings(), model.svm
        kernel_params = (settings.decay, settings.power, settings.most_skipped)
        return (
            svm.weights
            @ [
                reference_kernel(word, landmark, *kernel_params)
                for landmark in svm.kernel.landmarks
            ]
            + svm.bias
        )

    for text in (
        generate_toxic_text(seed, 25, seed % 3).replace("idiot", "idixot")
        for seed in range(500, 504)
    ):
        margins = [
            compute_margin(word)
            for sentence in text.split(".")
            for word in set(sentence.split())
        ]
        raw_score = (
            math.log1p(sum(min(max(margin, 0), 1) for margin in margins))
            + min(max(*margins, -1), 1) / 2
        )
        expected = 1 / (
            1 + math.exp(-model.calibration[0] * raw_score - model.calibration[1])
        )
        assert model.scores(pa.array([text]))[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts", [[""], ["", " ", "12 ..."], ["i"], ["id", "iot mo.", "ron"]]
)
def test_texts_without_whole_words_are_not_toxic(model, texts):
    assert (model.scores(pa.array(texts)) < 0.1).all()


def test_long_texts_are_classified_correctly(model):
    long_text = generate_text(902, 60_000)
    unpunctuated = generate_text(903, 20_000).replace(".", "")
    scores = model.scores(
        pa.array(
            [
                long_text,
                unpunctuated,
                unpunctuated.replace(" ", ""),
                f"{long_text} You worthless moron.",
            ]
        )
    )
    assert (scores >= THRESHOLD).tolist() == [False, False, False, True]


def test_trains_on_single_labelled_sentences():
    rows = [(i, generate_toxic_text(i, 8, i % 2), i % 2) for i in range(400)]
    scores = fit_model(rows[:300]).scores(pa.array([text for _, text, _ in rows[300:]]))
    assert (scores >= THRESHOLD).tolist() == [bool(label) for _, _, label in rows[300:]]


def test_only_sentences_with_insults_are_labelled_toxic():
    rows = TRAINING_ROWS + [TRAINING_ROWS[0]] * 50
    sentences = tokenize_sentences(pa.array([text for _, text, _ in rows]))
    labelled = label_sentences(
        sentences, np.array([label for _, _, label in rows], bool)
    )
    assert set(sentences.vocabulary.take(labelled.blamed).to_pylist()) == set(INSULTS)
    assert len(labelled.toxic) >= 180


def test_tokenizes_texts_into_sentences_of_distinct_normalized_words():
    sentences = tokenize_sentences(
        pa.array(["Ab, ab cd! E-f\ng h i j 12", "", "... 3", "x" * 39 + "y"])
    )
    words = [
        sorted(sentences.vocabulary.take(sentences.words_of(i)).to_pylist())
        for i in range(4)
    ]
    assert words == [
        ["ab", "cd"],
        ["e", "ef", "f"],
        ["ghij"],
        ["x" * 32, "x" * 23 + "y"],
    ]
    assert sentences.text.tolist() == [0, 0, 0, 3]


@given(st.lists(WORDS, min_size=1, max_size=5), st.lists(WORDS, min_size=1, max_size=5))
def test_kernel_matches_brute_force_subsequence_count(words, landmarks):
    actual = LandmarkKernel(landmarks, 0.6, 2, 3).project(
        pa.array(words), np.eye(len(landmarks))
    )
    assert np.allclose(
        actual,
        [
            [reference_kernel(word, landmark, 0.6, 2) for landmark in landmarks]
            for word in words
        ],
    )


def test_nystrom_features_reproduce_kernel_values_for_landmarks():
    kernel = LandmarkKernel([*INSULTS, "idiot"], 0.7, 3, 3)
    words = ["idiot", "idixot", "moron"]
    features = kernel.project(pa.array(words), compute_nystrom_map(kernel))
    assert np.allclose(
        features @ features[0],
        [reference_kernel("idiot", word, 0.7, 3) for word in words],
    )


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((300, 6))
    labels = np.sign(features[:, 0] + 0.5 * rng.standard_normal(300))
    weights = fit_squared_hinge(features, labels, 2.0)
    assert np.allclose(
        weights,
        4 * features.T @ (labels * np.maximum(1 - labels * (features @ weights), 0)),
        atol=1e-6,
    )


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [(0, 0), (0, 1), (None, 1), (3, None), (5000, 1)]
    training_df = corpus.with_colliding_columns(
        make_documents_df(
            spark, [row[:2] for row in TRAINING_ROWS + TRAINING_ROWS[:2]] + [(1, None)]
        )
    )
    trained_model = train_toxicity(
        training_df.withColumn("toxic", lit(1)),
        make_labels_df(spark, TRAINING_ROWS + edge_case_labels),
    )
    docs_df = corpus.with_colliding_columns(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, (None, "You stupid idiot.", "rude")]
        )
    )
    scored = score_toxicity(
        docs_df.withColumn("Score", lit("replaced")), trained_model
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.source == "rude")
        for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1
    corpus.assert_colliding_columns_preserved(scored)


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    fit_calls, original_fit = [], ToxicityModel.fit
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    docs_df = make_documents_df(
        spark,
        [(doc_id, text * (1 + 3 * label)) for doc_id, text, label in TRAINING_ROWS],
    )
    train_toxicity(
        docs_df,
        make_labels_df(spark, TRAINING_ROWS),
        max_documents=40,
        max_bytes=30_000,
    )
    texts, is_toxic, _ = fit_calls[0]
    assert (~is_toxic).sum() == 40
    assert 27_000 < sum(map(len, texts.filter(is_toxic).to_pylist())) <= 30_000


def test_oversized_texts_do_not_exhaust_sample_byte_budget(spark, monkeypatch):
    fit_calls, original_fit = [], ToxicityModel.fit
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    rows = TRAINING_ROWS + [
        (1000 + i, generate_toxic_text(i, 15_000, 1), 1) for i in range(10)
    ]
    train_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]),
        make_labels_df(spark, rows),
        max_bytes=100_000,
    )
    texts, is_toxic, _ = fit_calls[0]
    assert set(texts.filter(is_toxic).to_pylist()) == {
        text for _, text, label in TRAINING_ROWS if label
    }


@pytest.mark.parametrize("rows", [[], TRAINING_ROWS[1:4]])
def test_missing_class_warns_and_predicts_non_toxic(spark, rows):
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    with pytest.warns(UserWarning, match="no toxicity model"):
        untrained_model = train_toxicity(docs_df, make_labels_df(spark, rows))
    assert [row[-2:] for row in score_toxicity(docs_df, untrained_model).collect()] == [
        (0.0, 0)
    ] * len(rows)
