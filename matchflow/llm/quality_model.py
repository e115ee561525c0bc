"""A document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchflow.llm.arrays import pack_matrix_rows, iter_text_slices
from matchflow.llm.random_indexing import build_context_vectors, pool_texts
from matchflow.llm.training import (
    run_adam_steps,
    collect_vectors,
    sample_labelled_docs,
    apply_text_scorer,
    sigmoid,
)

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

_CALIBRATION_FOLDS = 5
_STEPS = 2000
_BATCH_ROWS = 256
_RATE = 0.01
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, hidden: int) -> Network:
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        layers = [
            rng.normal(0, num_features**-0.5, (num_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        ]
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-4, layers)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            grads = network.gradients(features[batch_indices], labels[batch_indices])
            return [grad + _WEIGHT_DECAY * layer for grad, layer in zip(grads, layers)]

        for _ in run_adam_steps(layers, compute_batch_gradients, _STEPS, _RATE):
            pass
        return network

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each array in `layers`."""
        scaled, activations, logits = self._forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.layers[2]) * (activations > 0)
        return [
            scaled.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            activations.T @ errors,
            errors.sum(),
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_bias = self.layers
        scaled = (features - self.centre) / self.spread
        activations = np.maximum(scaled @ hidden_weights + hidden_biases, 0)
        return scaled, activations, activations @ output_weights + output_bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. `base_rate` is the sample's positive rate; `network` is None unless both classes were present."""

    vectors: np.ndarray
    network: Network | None
    temperature: float
    base_rate: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        features, word_counts = pool_texts(texts, self.vectors)
        return np.where(
            word_counts > 0,
            sigmoid(self.network.logits(features) / self.temperature),
            self.base_rate,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_labelled: int = 25_000,
    hidden: int = 32,
) -> QualityModel:
    """Learn word vectors from all `docs` and train the network on at most `most_labelled` labelled documents.

    One fifth of each class is held out to calibrate the temperature. If the sample lacks either class, no
    network is trained and every text is scored with the only observed label, or 1 if there are no labels.
    """
    vectors = build_context_vectors(docs)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                pooled, _ = pool_texts(batch["text"][text_slice], vectors)
                features = pack_matrix_rows(pooled.astype(np.float32))
                yield batch[text_slice].select(["order", "label"]).append_column(
                    "features", features
                )

    sample = sample_labelled_docs(docs, labels, label, most_labelled)
    sample = sample.selectExpr("xxhash64(doc_id) AS order", "label", "text")
    sample = collect_vectors(
        sample.mapInArrow(extract_features, "order long, label int, features binary"),
        "features",
    )
    label_order = np.lexsort((sample["order"], sample["label"]))
    features = sample["features"]
    targets = sample["label"][label_order]
    if len(np.unique(targets)) < 2:
        return QualityModel(vectors, None, 1.0, float(targets.min(initial=1)))

    index_in_class = np.arange(len(targets)) - targets * np.count_nonzero(targets == 0)
    is_holdout = index_in_class % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    network = Network.fit(
        features[label_order[~is_holdout]], targets[~is_holdout], hidden
    )
    temperature = fit_temperature(
        network.logits(features[label_order[is_holdout]]), targets[is_holdout]
    )
    return QualityModel(vectors, network, temperature, float(targets.mean()))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature (logit divisor) that minimises log loss. Return 1 for empty input.

    Labels are smoothed by class counts (Platt, 1999), as a perfect classifier would otherwise drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    temperatures = np.geomspace(0.05, 20, 241)
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add a column with the probability that each full `text` is high quality. Null or wordless texts get the base rate.

    The score depends only on the text, so duplicate texts get the same score.
    """
    return docs.withColumn(column, apply_text_scorer(model.probabilities))
