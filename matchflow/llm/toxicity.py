"""A toxicity classifier with counterfactual logit pairing (Garg, Perot, Limtiaco, Taly, Chi and Beutel, 2019).

The model is a sparse logistic regression on words and their stems. A text's score is the maximum over its
passages and all weights are non-negative, so harmless text cannot mask toxic text. The trade-off is that with
few or noisy labels, very long texts are more prone to false positives.

Abusive terms tend to occur in bursts while incidental words do not, so a feature that repeats within toxic passages
is stronger evidence than one that appears once. Stronger features get a smaller L1 penalty (adaptive lasso; Zou, 2006).

Identity terms are more frequent in toxic text than in other text, so a plain model learns to reject any
mention of them. To reduce this bias, labelled sentences are paired with counterfactuals in which an identity
term is swapped, and the squared logit difference of each pair is added to the loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, xxhash64

from matchflow.functions.columns import named, sum_columns
from matchflow.llm.arrays import (
    count_pairs,
    distinct,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    iter_text_slices,
    combine_chunks,
)
from matchflow.llm.identity_terms import (
    IDENTITY_GROUPS,
    generate_counterfactuals,
    sample_identity_mentions,
)
from matchflow.llm.staging import staged_steps
from matchflow.llm.training import (
    run_adam_steps,
    sample_labelled_docs,
    apply_text_scorer,
    sigmoid,
)
from matchflow.llm.words import TokenisedTexts, split_words, normalise_words

TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 512
STEM_LENGTHS = (4, 5, 6, 7)

# Term frequency thresholds: a feature is scored on the documents that contain it at least this often in one passage.
_BURSTS = (1, 2, 3, 4)
# A feature is selected if its log-likelihood gain, summed over bursts above _LEAST_LOG_ODDS, exceeds _LEAST_GAIN.
_LEAST_LOG_ODDS, _LEAST_GAIN = 1.4, 6.0
# Upper bound on a feature's saturated term frequency within a passage. Counts are not normalised by passage
# length, because padding could then hide an insult.
_SATURATION = 4.0
_STEPS, _RATE, _LASSO, _RIDGE = 400, 0.2, 0.5, 0.1


class _SparseMatrix(NamedTuple):
    """A sparse matrix in COO format with `height` rows and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], num_columns)


class _ToxicityLoss(NamedTuple):
    """Log loss over passages, plus `pairing` times each pair's squared logit difference, plus L1 and L2 penalties."""

    passages: _SparseMatrix
    truths: np.ndarray
    originals: _SparseMatrix
    swaps: _SparseMatrix
    pairing: float
    lasso: np.ndarray
    ridge: float

    def gradients(self, weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        num_features = len(weights)
        errors = sigmoid(self.passages.times(weights) + bias) - self.truths
        pair_errors = (
            2
            * self.pairing
            * (self.swaps.times(weights) - self.originals.times(weights))
        )
        pairing_grad = self.swaps.transposed_times(
            pair_errors, num_features
        ) - self.originals.transposed_times(pair_errors, num_features)
        weight_grad = (
            self.passages.transposed_times(errors, num_features)
            + pairing_grad
            + self.lasso
            + self.ridge * weights
        )
        return [weight_grad, errors.sum()]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with one weight per feature. A feature is a stem, or a whole word with a trailing space."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        passages, offsets = _build_passage_matrix(texts, self.features)
        return sigmoid(
            np.maximum.reduceat(passages.times(self.weights), offsets[:-1]) + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_labelled: int = 25_000,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    most_sentences: int = 2000,
    pairing_weight: float = 1.0,
) -> ToxicityModel:
    """Fit on one passage from each of up to `most_labelled` documents, and up to `most_sentences` of their sentences.

    Spark selects the sample's predictive features (with no cap on their number) and each document's most toxic
    passage; only those are collected to the driver. Long sentences are paired using the words around each identity
    term. A `pairing_weight` of 0 disables logit pairing. If the sample has only one class, every text scores that
    label; if it is empty, every text scores 0.
    """
    with staged_steps(docs.sparkSession) as stage:
        sample = stage(sample_labelled_docs(docs, labels, label, most_labelled))
        base_rate = sample.agg(avg("label")).first()[0] or 0
        if base_rate in (0, 1):
            return ToxicityModel(
                pa.array([], pa.large_string()),
                np.zeros(0),
                math.inf if base_rate else -math.inf,
            )
        features, log_odds, gains = _select_toxic_features(sample, base_rate)
        passages, targets = _select_most_toxic_passages(sample, features, log_odds)
        sentences = sample_identity_mentions(sample, identity_groups, most_sentences)

    pairs = [
        (sentence, swapped)
        for sentence in sentences
        for swapped in generate_counterfactuals(sentence, identity_groups)
    ]
    pair_texts = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    originals, counterfactuals = (
        _build_passage_matrix(texts, features)[0] for texts in pair_texts
    )
    pairing_penalty = pairing_weight * len(targets) / max(len(pairs), 1)
    loss = _ToxicityLoss(
        passages,
        targets,
        originals,
        counterfactuals,
        pairing_penalty,
        _LASSO * (_LEAST_GAIN / gains) ** 2,
        _RIDGE,
    )
    weights = np.zeros(len(features))
    bias = np.array([math.log(base_rate / (1 - base_rate))])
    for _ in run_adam_steps(
        [weights, bias], lambda: loss.gradients(weights, bias), _STEPS, _RATE
    ):
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        features.filter(weights > 0), weights[weights > 0], float(bias[0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a column with the probability that `text` is toxic. Null texts and texts with no words get the minimum score.

    The score depends only on the text, so duplicate texts get the same score.
    """
    return docs.withColumn(column, apply_text_scorer(model.probabilities))


def _select_toxic_features(
    sample: DataFrame, base_rate: float
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the features most predictive of toxicity, their smoothed log odds ratios and their log-likelihood gains."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield from _count_feature_frequencies(
                    batch["text"][text_slice], batch["label"][text_slice].to_numpy()
                )

    def build_gain_expr(count_col: str, class_rate: float) -> str:
        return f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (toxic + clean) / {class_rate}D))"

    counts = sample.mapInArrow(
        count_frequencies, "feature string, burst long, toxic long, clean long"
    )
    feature_stats = (
        counts.groupBy("feature", "burst")
        .agg(*sum_columns("toxic", "clean"))
        .select(
            "feature",
            *named(
                log_odds=f"ln((toxic / {base_rate}D + 2) / (clean / {1 - base_rate}D + 2))",
                gain=f"{build_gain_expr('toxic', base_rate)} + {build_gain_expr('clean', 1 - base_rate)}",
            ),
        )
    )
    candidates = feature_stats.filter(f"log_odds > {_LEAST_LOG_ODDS}").groupBy(
        "feature"
    )
    # Sum as decimals so that the result does not depend on row order.
    candidates = candidates.agg(
        *named(
            log_odds="max(log_odds)", gain="double(sum(CAST(gain AS decimal(18, 6))))"
        )
    )
    candidates = candidates.filter(f"gain > {_LEAST_GAIN}")
    selected = candidates.toArrow().sort_by(
        [("gain", "descending"), ("feature", "ascending")]
    )
    return (
        combine_chunks(selected["feature"].cast(pa.large_string())),
        selected["log_odds"].to_numpy(),
        selected["gain"].to_numpy(),
    )


def _count_feature_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each feature and burst, count the toxic and clean texts with at least `burst` occurrences in one passage."""
    words = split_words(texts)
    word_passage_ids, offsets = _split_passages(words)
    forms, term_ids = _build_terms_and_stems(words.strings())
    features, feature_ids = distinct(forms)
    passage_ids, feature_ids, counts = _count_features(
        word_passage_ids, term_ids, feature_ids
    )
    text_ids = sizes_to_segment_ids(np.diff(offsets))[passage_ids]
    for burst in _BURSTS:
        burst_text_ids, burst_feature_ids, _ = count_pairs(
            text_ids[counts >= burst], feature_ids[counts >= burst]
        )
        doc_freqs = np.bincount(burst_feature_ids)
        seen_ids = np.flatnonzero(doc_freqs)
        toxic_freqs = np.bincount(burst_feature_ids, labels[burst_text_ids]).astype(
            np.int64
        )[seen_ids]
        columns = [
            features.take(seen_ids).cast(pa.string()),
            np.full(len(seen_ids), burst),
            toxic_freqs,
            doc_freqs[seen_ids] - toxic_freqs,
        ]
        yield pa.record_batch(columns, names=["feature", "burst", "toxic", "clean"])


def _select_most_toxic_passages(
    sample: DataFrame, features: pa.Array, log_odds: np.ndarray
) -> tuple[_SparseMatrix, np.ndarray]:
    """Return the feature matrix of each document's passage with the highest log odds, and the document labels."""

    def select_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                matrix, offsets = _build_passage_matrix(
                    batch["text"][text_slice], features
                )
                top_passage_ids = np.lexsort(
                    (-matrix.times(log_odds), sizes_to_segment_ids(np.diff(offsets)))
                )[offsets[:-1]]
                entry_mask = np.isin(matrix.rows, top_passage_ids)
                list_offsets = sizes_to_offsets(
                    np.bincount(matrix.rows, minlength=matrix.height)[top_passage_ids]
                )
                list_arrays = [
                    pa.ListArray.from_arrays(list_offsets, array[entry_mask])
                    for array in (matrix.columns, matrix.values)
                ]
                yield pa.record_batch(
                    [batch["label"][text_slice], *list_arrays],
                    names=["label", "columns", "values"],
                )

    selected = sample.mapInArrow(
        select_passages, "label int, columns array<long>, values array<double>"
    )
    # Row order affects floating-point sums, so sort by hash to make it independent of partitioning.
    selected = selected.withColumn("order", xxhash64("*")).toArrow().sort_by("order")
    rows = sizes_to_segment_ids(pc.list_value_length(selected["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(selected[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        _SparseMatrix(rows, columns, values, len(selected)),
        selected["label"].to_numpy(),
    )


def _build_terms_and_stems(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all distinct terms followed by their stems of each length, and each word's term index."""
    unique_words, word_ids = distinct(words)
    terms, term_ids = distinct(normalise_words(unique_words))
    terminated_terms = pc.binary_join_element_wise(
        terms, *pa.array([" ", ""], terms.type)
    )
    stems = [
        pc.utf8_slice_codeunits(terminated_terms, 0, length) for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([terminated_terms, *stems]), term_ids[word_ids]


def _split_passages(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into one or more passages. Return each word's passage id and each text's passage offset."""
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = sizes_to_segment_ids(words.counts)
    return (
        offsets[text_ids]
        + concat_ranges(0, words.counts)
        * passage_counts[text_ids]
        // words.counts[text_ids],
        offsets,
    )


def _count_features(
    word_passage_ids: np.ndarray, term_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return passage ids, feature ids and counts, given the feature id (or -1) of each `_build_terms_and_stems` form."""
    feature_ids = np.sort(feature_ids.reshape(len(STEM_LENGTHS) + 1, -1), axis=0)
    # A short word equals its own stems, so deduplicate to count it once.
    feature_ids[:-1][feature_ids[:-1] == feature_ids[1:]] = -1
    matched_words = np.flatnonzero(feature_ids[-1][term_ids] >= 0)
    form_idx, word_idx = np.nonzero(feature_ids[:, term_ids[matched_words]] >= 0)
    return count_pairs(
        word_passage_ids[matched_words[word_idx]],
        feature_ids[form_idx, term_ids[matched_words[word_idx]]],
    )


def _build_passage_matrix(
    texts: pa.Array, features: pa.Array
) -> tuple[_SparseMatrix, np.ndarray]:
    """Return the passage-by-feature matrix of saturated term frequencies, and each text's passage offset."""
    words = split_words(texts)
    word_passage_ids, offsets = _split_passages(words)
    forms, term_ids = _build_terms_and_stems(words.strings())
    rows, columns, counts = _count_features(
        word_passage_ids,
        term_ids,
        pc.index_in(forms, features).fill_null(-1).to_numpy(),
    )
    return (
        _SparseMatrix(
            rows,
            columns,
            counts * _SATURATION / (counts + _SATURATION - 1),
            int(offsets[-1]),
        ),
        offsets,
    )
