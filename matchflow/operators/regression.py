"""Linear and logistic regression on SQL features, fitted with MLlib and returned as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint_with_metrics


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.01
) -> str | None:
    """Fit ridge regression on non-null features and return SQL predicting `label`, or None if `train_df` is empty."""
    if train_df.isEmpty():
        return None
    examples = train_df.select(
        _to_feature_vector(_feature_array_sql(features)),
        *named(label=f"double({label})"),
    )
    model = LinearRegression(solver="normal", regParam=penalty).fit(examples)
    return f"({model.intercept}D + {_weighted_sum_sql(model.coefficients, features)})"


def fit_win_probability(
    train_df: DataFrame, features: Sequence[str], label: str
) -> str:
    """Fit logistic regression and return SQL for the probability that `label` is true (0.5 if `train_df` is empty).

    Each feature must change sign when the two teams are swapped, so a tied position has probability 0.5.
    Rows are first aggregated into weighted examples, so each optimiser pass reads a distinct feature vector only once.
    """
    # Orient features towards the winner so that mirrored positions collapse into one example.
    winner_features_sql = _feature_array_sql(
        f"if({label}, 1, -1) * ({feature})" for feature in features
    )
    weighted = train_df.groupBy(*named(leads=winner_features_sql)).agg(
        *named(weight="double(count(*))")
    )
    weighted, metrics = checkpoint_with_metrics(weighted, total="sum(weight)")
    if not metrics["total"]:
        return "0.5D"
    labelled = weighted.select("*", *named(label="explode(array(1D, 0D))"))
    examples = labelled.select(
        _to_feature_vector("transform(leads, lead -> (2 * label - 1) * lead)"),
        "label",
        "weight",
    )
    penalty = max(1 / metrics["total"], 1e-4)
    model = LogisticRegression(
        weightCol="weight", fitIntercept=False, regParam=penalty, tol=1e-4
    ).fit(examples)
    return f"(1 / (1 + exp(-{_weighted_sum_sql(model.coefficients, features)})))"


def _feature_array_sql(features: Iterable[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _to_feature_vector(array_sql: str) -> Column:
    return array_to_vector(expr(array_sql)).alias("features")


def _weighted_sum_sql(weights: Iterable[float], features: Sequence[str]) -> str:
    return f"({' + '.join(f'{weight}D * ({feature})' for weight, feature in zip(weights, features) if weight) or '0D'})"
