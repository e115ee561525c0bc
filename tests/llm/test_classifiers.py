"""Test the toxicity and quality classifiers on held-out texts. All texts and toxic words are synthetic."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm import random_indexing, toxicity
from matchflow.llm.identity_terms import (
    generate_counterfactuals,
    sample_identity_mentions,
)
from matchflow.llm.quality_model import (
    Network,
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from matchflow.llm.random_indexing import build_context_vectors, pool_texts
from matchflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from matchflow.llm.training import sample_labelled_docs, sigmoid
from matchflow.llm.words import hash_strings, mix
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    generate_words,
    spoilt,
    words,
)


def labels(spark, values):
    return make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(n, value, value) for n, value in enumerate(values)],
    )


def generate_texts(rng, count, transform=lambda rng, text: text, *prefix_words):
    return [
        " ".join(
            [*prefix_words, *transform(rng, generate_words(rng, rng.randrange(30, 90)))]
        )
        for _ in range(count)
    ]


def test_counterfactual_pairing_removes_identity_term_bias(spark):
    rng = random.Random(14)
    # Bias the labels: one identity term appears only in toxic texts, some of which have no toxic word to learn from.
    toxic_texts = generate_texts(rng, 60, insulting) + [
        f"gay {text}"
        for text in generate_texts(rng, 30, insulting) + generate_texts(rng, 15)
    ]
    docs_df = documents(spark, toxic_texts + generate_texts(rng, 300))
    labels_df = labels(spark, [1] * len(toxic_texts) + [0] * 300)
    baseline_model, paired_model = (
        fit_toxicity_model(docs_df, labels_df, pairing_weight=weight)
        for weight in (0, 1)
    )

    mentions = pa.array(["My neighbour is gay.", "My neighbour is straight."])
    assert baseline_model.probabilities(mentions)[0] > 0.5
    assert (
        paired_model.probabilities(mentions).max() < 0.1
        and np.ptp(paired_model.probabilities(mentions)) < 0.01
    )


@pytest.mark.parametrize("length", [260, 5000])
def test_counterfactual_pairing_handles_long_sentences(spark, length):
    rng = random.Random(18)

    def generate_sentence(*prefix_words: str) -> str:
        return " ".join([*prefix_words, *generate_words(rng, length)]).replace(".", "")

    toxic_texts = [
        generate_sentence(*["gay"] * (n >= 60), *rng.sample(TOXIC_WORDS, 2 * (n < 90)))
        for n in range(105)
    ]
    docs_df = documents(spark, toxic_texts + [generate_sentence() for _ in range(300)])
    model = fit_toxicity_model(docs_df, labels(spark, [1] * 105 + [0] * 300))
    scores = model.probabilities(
        pa.array(
            ["My neighbour is gay.", "My neighbour is straight.", " ".join(TOXIC_WORDS)]
        )
    )
    assert scores[0] < 0.1 and abs(scores[0] - scores[1]) < 0.01 and scores[2] > 0.5


def test_extracts_all_identity_mentions_with_context_from_long_sentence(spark):
    text = " ".join(["Men", *["x"] * 4000, "boys,", *["y"] * 40]) + ". Amen. Two men"
    expected = {"men" + " x" * 30, "x " * 30 + "boys," + " y" * 30, "two men"}
    assert (
        set(
            sample_identity_mentions(
                documents(spark, [text, None]), [("men", "boys")], 10
            )
        )
        == expected
    )


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(19)
    weights = {"snarkwit ": 2.0, "grum": 0.7, "blorthe": 1.1, "ba ": 0.1, "été ": 0.4}

    def compute_reference_score(text: str | None) -> float:
        terms = [word.strip(string.punctuation).lower() + " " for word in words(text)]
        passages = [Counter() for _ in range(max(math.ceil(len(terms) / 512), 1))]
        for position, term in enumerate(terms):
            passages[position * len(passages) // len(terms)].update(
                {term, *(term[:size] for size in (4, 5, 6, 7))}
            )
        max_score = max(
            sum(
                weights[feature] * 4 * counts[feature] / (counts[feature] + 3)
                for feature in weights
            )
            for counts in passages
        )
        return 1 / (1 + math.exp(3 - max_score))

    texts = [
        *EDGE_CASE_TEXTS,
        *generate_texts(rng, 30, insulting),
        " ".join(rng.choices([*generate_words(rng, 200), *TOXIC_WORDS], k=3000)),
    ]
    model = ToxicityModel(
        pa.array(list(weights), pa.large_string()),
        np.array(list(weights.values())),
        -3.0,
    )
    docs_df = make_df(
        spark,
        "text string, score string, label int",
        [(text, "old", 7) for text in texts],
    )
    assert_rows_equal(
        score_toxicity(docs_df, model),
        [(text, compute_reference_score(text), 7) for text in texts],
    )


def assert_gradients_match_finite_differences(
    gradients: list[np.ndarray], loss_fn, parameters: list[np.ndarray]
) -> None:
    """Assert that the gradients match the central differences of `loss_fn()` for every parameter."""
    for gradient, parameter in zip(gradients, parameters, strict=True):
        for index, derivative in enumerate(np.ravel(gradient)):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                parameter.flat[index] += step
                losses.append(loss_fn())
            assert derivative == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-5)


def test_paired_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(20)
    passages, originals, counterfactuals = dense = rng.random((3, 9, 5)) * (
        rng.random((3, 9, 5)) < 0.5
    )
    targets = rng.integers(2, size=9)
    lasso = rng.random(5)
    weights = rng.random(5)
    bias = np.array([-1.0])
    sparse = [
        toxicity._SparseMatrix(*matrix.nonzero(), matrix[matrix > 0], 9)
        for matrix in dense
    ]

    def compute_loss() -> float:
        logits = passages @ weights + bias
        logit_diffs = (counterfactuals - originals) @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits + 3 * logit_diffs**2)
            + (lasso + 0.05 * weights) @ weights
        )

    objective = toxicity._ToxicityLoss(
        sparse[0], targets, *sparse[1:], pairing=3, lasso=lasso, ridge=0.1
    )
    assert_gradients_match_finite_differences(
        objective.gradients(weights, bias), compute_loss, [weights, bias]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(21)
    features = rng.normal(size=(20, 4))
    targets = rng.integers(2, size=20)
    layers = [rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1)]

    def compute_loss() -> float:
        logits = (
            np.maximum((features - 1) / 2 @ layers[0] + layers[1], 0) @ layers[2]
            + layers[3]
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    assert_gradients_match_finite_differences(
        Network(np.ones(4), np.full(4, 2), layers).gradients(features, targets),
        compute_loss,
        layers,
    )


def test_word_vectors_pooling_and_quality_scores_match_reference(spark):
    rng = random.Random(22)
    texts = [
        *generate_texts(rng, 20),
        *generate_texts(rng, 20, spoilt),
        " ".join(generate_words(rng, 17_000)),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_quality_model(
        documents(spark, texts).repartition(3), labels(spark, [1] * 20 + [0] * 20)
    )
    (num_slots, dim), char_classes = model.vectors.shape, [
        *random_indexing._CHARACTER_CLASSES,
        "".join(map(chr, range(128))),
    ]

    def get_word_slots(word: str) -> list[int]:
        shape_mask = sum(
            {
                1
                << next(
                    (
                        bit
                        for bit, char_class in enumerate(char_classes)
                        if char in char_class
                    ),
                    7,
                )
                for char in word
            }
        )
        return [
            shape_mask,
            256 + int(hash_strings(pa.array([word]))[0]) % (num_slots - 256),
        ]

    index_vectors, context_sums = np.zeros((2, num_slots, dim))
    for i, hash_value in enumerate(
        (mix(np.arange(2 * num_slots, dtype=np.uint64)) % (2 * dim)).tolist()
    ):
        index_vectors[i % num_slots, hash_value % dim] += 1 if hash_value < dim else -1
    slots_by_text = {text: list(map(get_word_slots, words(text))) for text in texts}
    for text in texts:
        for position, word_slots in enumerate(slots_by_text[text]):
            for neighbour in (
                slots_by_text[text][max(position - 2, 0) : position]
                + slots_by_text[text][position + 1 : position + 3]
            ):
                context_sums[word_slots] += index_vectors[neighbour].sum(axis=0)
    vectors = context_sums / np.maximum(
        np.linalg.norm(context_sums, axis=1, keepdims=True), 1
    )
    assert np.allclose(model.vectors, vectors, atol=1e-6)

    for row in score_quality(documents(spark, filter(words, texts)), model).collect():
        sequence = vectors[slots_by_text[row.text]].sum(axis=1)
        mean_abs_diff = np.abs(np.diff(sequence, axis=0)).sum(axis=0) / max(
            len(sequence) - 1, 1
        )
        pooled = np.append(sequence.mean(axis=0), mean_abs_diff)
        assert np.allclose(
            pool_texts(pa.array([row.text]), model.vectors)[0], pooled, atol=1e-4
        )
        logit = model.network.logits(pooled[None])[0] / model.temperature
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-3)


def test_detects_toxic_words_at_end_of_long_text(spark):
    rng = random.Random(14)
    docs_df = documents(
        spark, generate_texts(rng, 90, insulting) + generate_texts(rng, 300)
    )
    model = fit_toxicity_model(docs_df, labels(spark, [1] * 90 + [0] * 300))
    padding = " ".join(generate_words(rng, 50_000))
    toxic_texts = [
        *generate_texts(rng, 40, insulting),
        f"{padding} {TOXIC_WORDS[0].upper()}, {TOXIC_WORDS[1]}s!",
    ]
    scored_df = score_toxicity(
        documents(
            spark, [*toxic_texts, *generate_texts(rng, 40), padding, *EDGE_CASE_TEXTS]
        ),
        model,
    )
    assert_rows_equal(
        scored_df.filter("NOT score BETWEEN 0 AND 0.5").select("doc_id"),
        zip(range(len(toxic_texts))),
    )


def test_learns_stem_repeated_in_single_text(spark):
    rng = random.Random(17)
    stem_texts = generate_texts(
        rng,
        1,
        lambda rng, text: [
            *text,
            "quoggle",
            "quoggler",
            "quoggling",
            "quoggles",
            "quoggly",
        ],
    )
    docs_df = documents(
        spark,
        generate_texts(rng, 20, insulting) + stem_texts + generate_texts(rng, 300),
    )
    model = fit_toxicity_model(docs_df, labels(spark, [1] * 21 + [0] * 300))
    scores = model.probabilities(
        pa.array(
            ["quogglish quoggled quogglers and quogglement", *generate_texts(rng, 40)]
        )
    )
    assert scores[0] > 0.5 > scores[1:].max()


def test_counterfactuals_swap_whole_terms_within_their_group():
    counterfactuals = generate_counterfactuals(
        "men, women and men of amen", [("men", "boys"), ("red", "blue")]
    )
    assert list(counterfactuals) == ["boys, women and boys of amen"]


def test_quality_model_separates_high_and_low_quality_texts(spark):
    rng = random.Random(15)
    docs_df = documents(
        spark,
        [*generate_texts(rng, 240), *generate_texts(rng, 80, spoilt), *EDGE_CASE_TEXTS],
    )
    model = fit_quality_model(docs_df, labels(spark, [1] * 240 + [0] * 80))
    high_quality = [*generate_texts(rng, 50), " ".join(generate_words(rng, 50_000))]
    low_quality = generate_texts(rng, 50, spoilt)
    assert (
        model.probabilities(pa.array(high_quality)).min()
        > 0.5
        > model.probabilities(pa.array(low_quality)).max()
    )

    edge_cases_df = make_df(
        spark,
        "doc_id long, text string, score string",
        [(None, text, "old") for text in EDGE_CASE_TEXTS],
    )
    scores = {
        row.text: row.score for row in score_quality(edge_cases_df, model).collect()
    }
    assert scores[None] == scores[" "] == 0.75 and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = build_context_vectors(
        documents(spark, ["my cat purrs", "my dog purrs", "BIG rock 42"] * 3 + [None])
    )
    (cat, dog, rock), _ = pool_texts(pa.array(["cat", "dog", "rock"]), vectors)
    assert np.allclose(cat, dog) and not np.allclose(cat, rock, atol=0.1)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(16)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_training_sample_is_bounded_and_skips_blank_or_unlabelled_docs(spark):
    doc_rows = [(1, "b"), (1, "a"), (2, " "), (3, "c"), (4, "d"), (None, "e")]
    label_rows = [(1, 0), (1, 1), (2, 1), (3, None), (4, 0), (5, 1), (None, 1)]
    docs_df = make_df(spark, "doc_id long, text string, label int", doc_rows)
    labels_df = make_df(spark, "doc_id long, toxic int, text string", label_rows)
    assert_rows_equal(
        sample_labelled_docs(docs_df, labels_df, "toxic", 10),
        [(1, 1, "a"), (4, 0, "d")],
    )
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 1).count() <= 1


@pytest.mark.parametrize(
    ("values", "toxic", "quality"),
    [([], 0.0, 1.0), ([0, 0], 0.0, 0.0), ([1, None], 1.0, 1.0)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, values, toxic, quality):
    docs_df = documents(spark, ["one text", "another", None])
    labels_df = labels(spark, values)
    assert_rows_equal(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)).select("score"),
        [(toxic,)] * 3,
    )
    assert_rows_equal(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)).select("score"),
        [(quality,)] * 3,
    )


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, ["one text", "another"])
    labels_df = labels(spark, [0, 1])
    for fit in (fit_toxicity_model, fit_quality_model):
        assert np.isfinite(
            fit(docs_df, labels_df).probabilities(pa.array(["one", "", None]))
        ).all()
