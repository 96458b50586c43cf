"""Tests for the toxicity and quality classifiers. All insults and spam are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from draftlake.llm.arrays import sigmoid
from draftlake.llm.fitting import sample_labelled_docs
from draftlake.llm.quality import QualityModel, loss_gradients
from draftlake.llm.toxicity import Ftrl, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_keyed_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def labels(spark, values, label_col):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, {label_col} int"
    )


def evaluate_on_texts(spark, texts, column):
    return [
        value
        for _, value in collect_sorted_rows(
            documents(spark, texts).select("doc_id", column.alias("x"))
        )
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    """Fit a model on one toxic word and one toxic skip-gram (two words with a one-word gap)."""
    rng = random.Random(0)
    texts = []
    toxic_labels = []
    label_by_template = {
        "grumbleskunk": 1,
        "you {} weevil": 1,
        "weevil {} you": 0,
        "you": 0,
        "weevil": 0,
        "": 0,
    }
    for template, label in [*label_by_template.items()] * 150:
        texts.append(
            f"{random_text(rng, 15)} {template.format(random_text(rng, 1))} {random_text(rng, 15)}"
        )
        toxic_labels.append(label)
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, "unlabelled"])
    )
    labels_df = with_conflicting_columns(
        labels(spark, [*toxic_labels, *[0] * len(EDGE_CASE_TEXTS), None], "toxic")
    )
    return ToxicityModel.fit(docs_df, labels_df, shard_bytes=100_000)


def test_learns_sparse_word_stem_and_skip_gram_features(spark, toxicity):
    texts = [
        "GRUMBLESKUNK!",
        "grumbleskunks",
        "you daft weevil",
        "weevil for you",
        "you",
        "weevil",
    ]
    scores = evaluate_on_texts(spark, texts, toxicity.score("text"))
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 3
    assert len(toxicity.features) < 30


def test_learns_rare_insult_regardless_of_shard_count(spark):
    rng = random.Random(3)
    insults = ["snotwurzel"] * 20 + ["grumbleskunk"] * 100 + [""] * 1_380
    docs_df = documents(
        spark, [f"{random_text(rng, 20)} {insult}" for insult in insults]
    )
    labels_df = labels(spark, [int(bool(insult)) for insult in insults], "toxic")
    for shard_bytes in (10**6, 10_000):
        model = ToxicityModel.fit(docs_df, labels_df, shard_bytes=shard_bytes)
        clean_score, toxic_score = evaluate_on_texts(
            spark, [random_text(rng, 20), "snotwurzel"], model.score("text")
        )
        assert clean_score < 0.5 < toxic_score


def test_detects_insult_at_end_of_long_text(spark, toxicity):
    long_text = "harmless words " * 100_000
    clean_score, toxic_score = evaluate_on_texts(
        spark, [long_text, long_text + "grumbleskunk"], toxicity.score("text")
    )
    assert clean_score < 0.5 < toxic_score


def test_texts_without_features_get_bias_only_score(spark, toxicity):
    scores = evaluate_on_texts(spark, EDGE_CASE_TEXTS * 2, toxicity.score("text"))
    assert (
        scores == pytest.approx([sigmoid(toxicity.bias)] * len(scores))
        and scores[0] < 0.5
    )


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    examples = [rng.choice(20, 4, replace=False) for _ in range(50)]
    targets = rng.random(50) < 0.4
    feature_values = rng.random(20) + 0.5
    actual_weights, actual_bias = Ftrl(alpha=0.3, l1=0, epochs=2).descend(
        examples, targets, feature_values, 0.0
    )
    weights = np.zeros(21)
    squared_grad_sums = np.zeros(21)
    for example, target in [*zip(examples, targets)] * 2:
        features = np.append(np.isin(range(20), example) * feature_values, 1)
        gradient = (sigmoid(weights @ features) - target) * features
        squared_grad_sums += gradient**2
        weights -= 0.3 * gradient / (1 + np.sqrt(squared_grad_sums))
    np.testing.assert_allclose([*actual_weights, actual_bias], weights)
    assert not Ftrl(l1=100).descend(examples, targets, feature_values, 0.0)[0].any()


@pytest.mark.parametrize(
    ("marks", "is_toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_toxicity_prediction_is_constant_with_fewer_than_two_classes(
    spark, marks, is_toxic
):
    model = ToxicityModel.fit(
        documents(spark, ["a", None]), labels(spark, marks, "toxic")
    )
    assert {
        score >= 0.5
        for score in evaluate_on_texts(spark, ["a", None], model.score("text"))
    } == {is_toxic}
    assert evaluate_on_texts(spark, [], model.score("text")) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["a"] * 1_000)
    labels_df = labels(spark, [0, 1] * 500, "toxic")
    sampled_ids = collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "toxic", 200), "doc_id"
    )
    assert 160 < len(sampled_ids) <= 200 and sampled_ids[-1] > (950,)
    assert sampled_ids == collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df.repartition(3), "toxic", 200), "doc_id"
    )


def test_document_with_multiple_labels_uses_max_label(spark):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 1), (None, 1)], "doc_id bigint, toxic int"
    )
    sample_df = sample_labelled_docs(
        make_keyed_documents(spark, [(1, "a"), (None, "b")]), labels_df, "toxic", 10
    )
    assert collect_sorted_rows(sample_df, "text", "label") == [("a", 1)]


def test_ordinal_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    levels = rng.integers(0, 4, 30)
    point = np.append(rng.normal(0, 2, 30), [-1, 0.2, 1.5])

    def loss(values):
        thresholds = np.array([-np.inf, *values[30:], np.inf])
        upper, lower = (
            sigmoid(thresholds[levels + offset] - values[:30]) for offset in (1, 0)
        )
        return -np.log(upper - lower).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(33)
    ]
    analytic = np.concatenate(loss_gradients(point[:30], levels, point[30:]))
    np.testing.assert_allclose(analytic, numeric, atol=1e-6)


def test_quality_model_separates_four_grades_on_held_out_texts(spark):
    rng = random.Random(2)
    spam_counts = {1: 30, 2: 15, 4: 5, 5: 0}
    grades = [*spam_counts] * 300
    texts = [
        random_text(rng, 40 - spam_counts[g]) + " BUY$$$" * spam_counts[g]
        for g in grades
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts[:1_000], *EDGE_CASE_TEXTS])
    )
    model = QualityModel.fit(
        docs_df, labels(spark, [*grades[:1_000], 1, None], "grade"), shard_bytes=200_000
    )
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )

    predicted_grades, tail_probs = np.transpose(
        evaluate_on_texts(spark, texts[1_000:], model.rate("text", min_grade=4))
    )
    assert np.abs(predicted_grades - grades[1_000:]).mean() < 0.4
    assert np.mean((tail_probs >= 0.5) == (np.array(grades[1_000:]) >= 4)) > 0.97

    long_rating, *empty_ratings = evaluate_on_texts(
        spark, [random_text(rng, 200_000), None, "", "?!"], model.rate("text", 2)
    )
    assert long_rating.expected_grade > 4 and set(empty_ratings) == {(1.0, 0.0)}


@pytest.mark.parametrize(("ratings", "only_grade"), [([], 0), ([3, 3], 3)])
def test_quality_prediction_is_constant_with_fewer_than_two_grades(
    spark, ratings, only_grade
):
    model = QualityModel.fit(
        documents(spark, ["a", None]), labels(spark, ratings, "grade")
    )
    rating = model.rate(col("text"), min_grade=only_grade)
    assert set(evaluate_on_texts(spark, ["a", *EDGE_CASE_TEXTS], rating)) == {
        (only_grade, 1.0)
    }
    assert evaluate_on_texts(spark, [], rating) == []
