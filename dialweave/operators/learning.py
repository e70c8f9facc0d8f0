"""Classifier training with Spark MLlib and evaluation by ROC AUC."""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, lit, try_divide

from dialweave.operators.ordering import with_row_number_per_key

_REGULARISATION = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over named feature columns, scored with a native column expression.

    If ``trained`` is false, scores are only valid for ranking and must not be treated as probabilities.
    """

    intercept: float
    features: Sequence[str]
    weights: Sequence[float]
    trained: bool = True

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model that predicts the boolean ``label_col``.

        Training requires both classes. If either is missing, warn and return a fallback model that is marked as
        untrained and ranks by the first feature only, so list the most reliable feature first.
        """
        positives, negatives = examples.agg(
            count_if(label_col), count_if(~col(label_col))
        ).first()
        if not positives or not negatives:
            warnings.warn(
                f"no model of {label_col} was trained: {positives} true, {negatives} false",
                stacklevel=2,
            )
            weights = [1.0] + [0.0] * (len(feature_cols) - 1)
            return cls(
                math.log((positives + 1) / (negatives + 1)),
                list(feature_cols),
                weights,
                trained=False,
            )
        feature_vector = array_to_vector(
            array(*(col(name).cast("double") for name in feature_cols))
        )
        training_data = examples.select(
            feature_vector.alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_REGULARISATION, maxIter=30, tol=1e-4).fit(
            training_data
        )
        return cls(
            model.intercept, list(feature_cols), model.coefficients.toArray().tolist()
        )

    def probability(self) -> Column:
        margin = sum(
            (
                col(name).cast("double") * weight
                for name, weight in zip(self.features, self.weights)
            ),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def compute_roc_auc(
    rows: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``area_under_roc`` for each score column, counting ties as half.

    AUC is derived from the rank sum of the positives (Mann-Whitney U), with tied scores given their average rank.
    """
    unpivoted = rows.select(
        label_col, *(col(name).cast("double") for name in score_cols)
    ).unpivot(label_col, None, "score", "level")
    tie_groups = with_row_number_per_key(
        unpivoted.dropna(), ["score"], ["level"], "rank"
    ).groupBy("score", "level")
    rank_stats = tie_groups.agg(
        count_if(label_col).alias("hits"),
        count_if(~col(label_col)).alias("misses"),
        avg("rank").alias("rank"),
    )
    positives = F.sum("hits").cast("double")
    negatives = F.sum("misses")
    u_statistic = F.sum(col("hits") * col("rank")) - positives * (positives + 1) / 2
    return rank_stats.groupBy("score").agg(
        F.sum("hits").alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives * negatives).alias("area_under_roc"),
    )
