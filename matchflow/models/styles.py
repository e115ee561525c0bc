"""Cluster players by playing style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.layers.entries import rallies
from matchflow.layers.results import appearances, get_full_lineup_matches
from matchflow.operators.checkpoints import checkpoint_with_metrics
from matchflow.session import run_concurrently

STYLE_FEATURES = {
    "won_share": "sum(if(team = 1, won_1, won_2)) / nullif(sum(won_1 + won_2), 0)",
    "deuce_share": "sum(deuces) / sum(rallies)",
    "tiebreak_share": "sum(tiebreaks) / sum(rallies)",
    "rallies_per_match": "sum(rallies) / count(*)",
}
_SEEDS = (1, 2, 3)


def compute_style_features(
    matches: DataFrame, points: DataFrame, min_rallies: int = 200
) -> DataFrame:
    """Compute `STYLE_FEATURES` for each player with at least `min_rallies` rallies whose winner is known."""
    match_stats = (
        rallies(points)
        .groupBy(*named(id="match_id"))
        .agg(
            *named(
                rallies="count(*)",
                deuces="count_if(is_deuce)",
                tiebreaks="count_if(is_tiebreak)",
                **{f"won_{team}": f"count_if(winner = {team})" for team in TEAMS},
            )
        )
    )
    return (
        appearances(get_full_lineup_matches(matches).join(match_stats, "id"))
        .groupBy("player")
        .agg(*named(**STYLE_FEATURES, decided="sum(won_1 + won_2)"))
        .filter(f"decided >= {min_rallies}")
        .drop("decided")
    )


def cluster_styles(styles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each player's `cluster`, using the lowest-cost of several k-means runs on the standardised features."""
    moments = {
        f"{moment}_{name}": f"{moment}({name})"
        for name in STYLE_FEATURES
        for moment in ("avg", "stddev_pop")
    }
    styles, metrics = checkpoint_with_metrics(styles, players="count(*)", **moments)
    varying_features = [
        name
        for name in STYLE_FEATURES
        if metrics["players"] and metrics[f"stddev_pop_{name}"] > 1e-12
    ]
    if not varying_features:
        return styles.select("*", *named(cluster="0"))

    z_scores = ", ".join(
        f"({name} - {metrics[f'avg_{name}']}D) / {metrics[f'stddev_pop_{name}']}D"
        for name in varying_features
    )
    vectors = styles.withColumn("features", array_to_vector(expr(f"array({z_scores})")))
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=0.02, predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        styles.sparkSession,
        *(lambda kmeans=kmeans: kmeans.fit(vectors) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
