"""Model tests: deterministic columns against brute force, quality on held-out labels, and label leakage."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, floor, least, lit, when

from dialweave.operators.clustering import fit_k_means
from dialweave.operators.learning import LogisticModel, compute_roc_auc
from dialweave.plans import models
from dialweave.plans.customers import get_latest_owners
from dialweave.queries import QUERIES
from dialweave.queries.statements import load_statement
from dialweave.sources.tables import TableReader
from tests.support import (
    assert_same_rows,
    sort_rows,
    collect_sorted,
    run_sql,
    tables_folder,
)


def area_under_roc(rows, score_col, label_col):
    ranks = rows[score_col].rank()
    positives = rows[label_col].sum()
    return (ranks[rows[label_col]].sum() - positives * (positives + 1) / 2) / (
        positives * (len(rows) - positives)
    )


def get_non_hub_contacts(call_sides):
    adjacency = defaultdict(set)
    for _, number, peer, _ in call_sides:
        if number != peer:
            adjacency[number].add(peer)
    hubs = {number for number, peers in adjacency.items() if len(peers) > 100}
    return {
        number: peers - hubs
        for number, peers in adjacency.items()
        if number not in hubs
    }


def find_overlapping_pairs(adjacency):
    return [
        (a, b, overlap)
        for a, b in combinations(sorted(adjacency), 2)
        if (overlap := len(adjacency[a] & adjacency[b])) > 2
    ]


@pytest.fixture(scope="module")
def odd_sides(odd_folder):
    return run_sql(odd_folder, load_statement("shared/call_sides"))[1]


@pytest.mark.usefixtures("as_if_large")
def test_new_contact_pairs(spark, odd_folder, odd_sides):
    adjacency = get_non_hub_contacts(side for side in odd_sides if not side[3])
    recent_pairs = {
        (number, peer) for _, number, peer, is_recent in odd_sides if is_recent
    }
    expected = [
        (a, b, overlap, (a, b) in recent_pairs)
        for a, b, overlap in find_overlapping_pairs(adjacency)
        if b not in adjacency[a]
    ]
    actual = collect_sorted(QUERIES["new_contact_prediction"](spark, odd_folder))
    assert [row[:4] for row in actual] == expected != []
    assert all(0 < row[4] < 1 for row in actual)


def test_new_contact_model_outperforms_overlap_baseline(spark, tmp_path):
    predictions = models.predict_new_contacts(
        TableReader(spark, tables_folder("sf0.1")).call_records(), str(tmp_path)
    ).toPandas()
    auc = {
        score_col: area_under_roc(predictions, score_col, "connected")
        for score_col in ("probability", "overlap")
    }
    assert auc["probability"] > auc["overlap"] + 0.01
    assert models.read_metrics(spark, str(tmp_path)) == pytest.approx(auc, abs=1e-3)


def test_latest_month_does_not_leak_into_predictions(spark, tmp_path):
    calls_df = TableReader(spark, tables_folder("sf0.01")).call_records()
    masked_df = calls_df.withColumn(
        "caller", when(col("folder_month") < 202406, col("caller"))
    )
    original_scores, masked_scores = (
        models.predict_new_contacts(df, str(tmp_path)).drop("connected")
        for df in (calls_df, masked_df)
    )
    assert original_scores.select("probability").distinct().count() > 1000
    assert_same_rows(collect_sorted(masked_scores), collect_sorted(original_scores))


@pytest.mark.usefixtures("as_if_large")
def test_same_owner_pairs(spark, odd_folder, odd_sides):
    crm_records = (
        line.rstrip("\t").split("\t")
        for (line,) in run_sql(
            odd_folder, "SELECT line FROM crm_lines ORDER BY line_id"
        )[1]
    )
    owner_by_number = {
        fields[2]: fields[-1].upper()
        for fields in crm_records
        if len(fields) > 2 and len(fields[-1]) == 18
    }
    expected = [
        (a, b, overlap, owner_by_number[a] == owner_by_number[b], a[-1] in "012")
        for a, b, overlap in find_overlapping_pairs(get_non_hub_contacts(odd_sides))
        if a in owner_by_number and b in owner_by_number
    ]
    assert (
        [
            row[:5]
            for row in collect_sorted(QUERIES["same_owner_model"](spark, odd_folder))
        ]
        == expected
        != []
    )


def test_same_owner_model_outperforms_overlap_baseline_on_held_out_pairs(spark):
    predictions = (
        QUERIES["same_owner_model"](spark, tables_folder("sf0.1"))
        .where("held_out")
        .toPandas()
    )
    assert (
        area_under_roc(predictions, "probability", "same_owner")
        > 0.95
        > area_under_roc(predictions, "overlap", "same_owner")
    )


def test_held_out_labels_do_not_leak_into_model(spark, odd_folder, tmp_path):
    tables = TableReader(spark, odd_folder)
    owners_df = get_latest_owners(tables.customers())
    # The smallest number ends in 0, so every pair containing it is held out.
    modified_df = owners_df.withColumn(
        "owner",
        when(col("number") == "13000000000", "someone else").otherwise(col("owner")),
    )
    before, after = (
        models.predict_same_owner(tables.call_records(), df, str(tmp_path))
        for df in (owners_df, modified_df)
    )
    assert before.where("same_owner").count() > after.where("same_owner").count()
    assert_same_rows(
        collect_sorted(after.drop("same_owner")),
        collect_sorted(before.drop("same_owner")),
    )


def test_single_class_model_falls_back_to_ranking_by_first_feature(spark):
    train_df = spark.range(8).select(
        col("id").alias("x"), (-2 * col("id")).alias("y"), lit(False).alias("label")
    )
    with pytest.warns(UserWarning, match="no model of label was trained"):
        model = LogisticModel.fit(train_df, ["x", "y"], "label")
    probabilities = [
        probability
        for _, probability in collect_sorted(train_df.select("x", model.probability()))
    ]
    assert probabilities[0] == pytest.approx(0.1)
    assert probabilities == sorted(set(probabilities))


def test_untrained_model_is_flagged_in_model_file_and_report(spark, tmp_path):
    two_months_df = (
        TableReader(spark, tables_folder("sf0.001"))
        .call_records()
        .where("folder_month >= 202405")
    )
    with pytest.warns(UserWarning, match="no model"):
        models.predict_new_contacts(two_months_df, str(tmp_path))
    assert not models.is_trained(spark, str(tmp_path))
    assert {
        row.trained for row in spark.read.json(str(tmp_path / "quality")).collect()
    } == {False}


@pytest.mark.usefixtures("any_size")
def test_roc_auc_is_exact_for_tiny_probabilities_and_ties(spark):
    df = spark.range(10).selectExpr(
        "id * 1e-30 as tiny", "int(id >= 3) as tied", "id >= 5 as label"
    )
    assert collect_sorted(compute_roc_auc(df, ["tiny", "tied"], "label")) == [
        ("tied", 5, 5, 0.8),
        ("tiny", 5, 5, 1.0),
    ]


def test_k_means_warns_when_not_converged(spark):
    points = spark.range(100).select("id", array(col("id") * 1.0).alias("point"))
    with pytest.warns(UserWarning, match="not settled"):
        assert not fit_k_means(
            points, 1, least("id", lit(2)), 3, most_iterations=2
        ).settled


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_segment_clustering_quality(spark, odd_folder, scale):
    folder = odd_folder if scale == "odd" else tables_folder(scale)
    calls = run_sql(
        folder,
        f"SELECT caller, callee FROM ({load_statement('shared/calls')}) WHERE caller <> callee",
    )[1]
    outgoing = Counter(caller for caller, _ in calls)
    incoming = Counter(callee for _, callee in calls)
    degrees = run_sql(folder, load_statement("shared/degrees"))[1]
    actual = collect_sorted(QUERIES["calling_profile_segments"](spark, folder))
    assert [row[:4] for row in actual] == sort_rows(
        (number, outgoing[number], incoming[number], degree)
        for number, degree in degrees
    )

    actual.sort(key=lambda row: (row[1] + row[2], row[0]))
    points = pd.DataFrame(np.log1p([row[1:4] for row in actual]))
    segments = np.array([row[4] for row in actual])
    centroids = points.groupby(segments).mean()
    nearest_centroid = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == segments).mean() >= 0.99

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()

    quintiles = np.concatenate(
        [
            np.full(len(chunk), index)
            for index, chunk in enumerate(np.array_split(segments, 5))
        ]
    )
    assert compute_inertia(segments) <= compute_inertia(quintiles)


def test_fewer_distinct_points_than_segments(spark):
    points = spark.range(10).select(array(col("id") % 2.0).alias("point"))
    assert fit_k_means(points, 1, lit(0), 5).points == [[0.0], [1.0]]


def test_empty_cluster_is_reseeded_from_outliers(spark):
    points = spark.createDataFrame(
        enumerate([[0.0]] * 6 + [[1.0], [1.0], [9.0]]), "place int, point array<double>"
    )
    assert fit_k_means(points, 1, floor(col("place") / 3), 3).points == [
        [0.0],
        [1.0],
        [9.0],
    ]
