"""Test the rule ensemble and toxicity classifier against analytical results and on held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tierscope.llm import jobs
from tierscope.llm.arrays import sigmoid
from tierscope.llm.documents import sample_labelled_texts
from tierscope.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rules,
    fit_lasso_logistic,
    score_quality,
)
from tierscope.llm.toxicity import (
    HashingVectorizer,
    FtrlProximal,
    score_toxicity,
    train_toxicity_classifier,
)


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    activations = rng.random((30, 2_000)) < 0.3
    labels = (
        rng.random(2_000) < sigmoid(3.0 * activations[0] - 2.0 * activations[1] - 0.5)
    ).astype(int)
    intercept, weights = fit_lasso_logistic(activations, labels, np.full(30, 0.02))
    residual = labels - sigmoid(intercept + weights @ activations)
    negative_gradient = activations @ residual / 2_000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residual.mean(), *negative_gradient[:2]] == pytest.approx(
        [0, 0.02, -0.02], abs=1e-5
    )
    assert np.abs(negative_gradient[2:]).max() <= 0.02


def test_recovers_known_conjunction_as_top_rule():
    rng = np.random.default_rng(0)
    features = {name: rng.integers(0, 20, 3_000).astype(float) for name in "xyz"}
    model = fit_rules(
        features, ((features["x"] > 9) & (features["y"] <= 6)).astype(int)
    )
    assert next(iter(model.rules)) == (
        Condition("x", True, 9.5),
        Condition("y", False, 6.5),
    )
    assert len(model.rules) <= 4 and "if x > 9.5 and y <= 6.5" in str(model)


def test_rules_compile_to_native_spark_expression(spark):
    is_short = Condition("n_words", False, 2)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(
        1.0, {(is_short,): -2.0, (is_short, is_mostly_uppercase): -0.5}
    )
    scored_df = score_quality(
        make_documents_df(spark, ["a b c", "a B", "A B", None]).repartition(2), model
    )
    assert collect_ordered_by_id(scored_df, "score") == pytest.approx(
        sigmoid(np.array([1, -1, -1.5, -1]))
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "[0-9]" not in get_physical_plan(scored_df)


def test_ftrl_weights_match_closed_form():
    learner = FtrlProximal(3, alpha=2.0, beta=1.0, l1=0.25, l2=0.5)
    learner.learn(np.array([0, 2]), np.array([0.4, 2.0]), 1)
    # The gradients are -0.2 and -1. The first is within the L1 threshold, so its weight stays zero.
    indices, weights = learner.sparse_weights()
    assert (indices.tolist(), weights.tolist()) == (
        [2],
        [pytest.approx((1 - 0.25) / ((1 + 1) / 2 + 0.5))],
    )
    assert learner.bias == pytest.approx(2 * 0.5 / 1.5)


def test_vectorizer_extracts_unigrams_bigrams_and_skip_grams_per_document():
    doc_indices, feature_indices, values = HashingVectorizer(
        bits=20, unit_words=2, pair_scale=0.5
    ).of([b"A b, c d", b"", b"a"])
    assert np.bincount(feature_indices[doc_indices == 0] >> 20).tolist() == [4, 3, 2, 1]
    assert (
        doc_indices.tolist().count(2) == 1
        and feature_indices[-1] in feature_indices[doc_indices == 0]
    )
    assert values[[0, 4, -1]] == pytest.approx([math.sqrt(0.5), math.sqrt(0.5) / 2, 1])


def test_toxicity_classifier_learns_skip_grams_regardless_of_partitioning(spark):
    # Synthetic phrases: both classes use the same words and differ only in the distance between them.
    phrases = ["you {0} {0} {0} {0} turnip", "{0} you {0} turnip {0} {0}"]
    texts = [
        f"{generate_text(10, n)} {phrases[n % 2].format(f'filler{n}')} {generate_text(10, -n)}"
        for n in range(700)
    ]
    documents = make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    labels = make_labels_df(spark, [(n, n % 2) for n in range(600)])
    model = train_toxicity_classifier(documents, labels)
    scores = collect_ordered_by_id(score_toxicity(documents, model), "score")
    assert [round(score) for score in scores[600:700]] == [0, 1] * 50
    assert all(0 < score < 0.5 for score in scores[700:]) and len(model.slots) < 300
    assert (
        train_toxicity_classifier(documents.repartition(3), labels).weights.tolist()
        == model.weights.tolist()
    )


def test_training_sample_is_capped_and_handles_edge_case_labels(spark):
    documents = make_documents_df(spark, ["text"] * 500)
    edge_case_labels = make_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (2, 0), (999, 1)]
    )
    assert sorted(
        sample_labelled_texts(documents, edge_case_labels, 10)
        .select("doc_id", "label")
        .collect()
    ) == [(0, 1), (2, 0)]
    assert (
        sample_labelled_texts(
            documents, make_labels_df(spark, [(n, 1) for n in range(900)]), 25
        ).count()
        == 25
    )


@pytest.mark.parametrize(
    "job, label, rare, least_recall",
    [(jobs.quality_scores, "quality", 0, 0.9), (jobs.toxicity_scores, "toxic", 1, 0.8)],
)
def test_held_out_precision_and_recall_for_minority_class(
    spark, large_sample_dir, job, label, rare, least_recall
):
    held_out_df = job(spark, large_sample_dir).filter("held_out")
    actual = F.col(label) == rare
    predicted = F.col("predicted") == rare
    labelled_df = held_out_df.join(
        jobs.read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labelled_df.select(
        F.count_if(actual & predicted), F.count_if(predicted), F.count_if(actual)
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > least_recall
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path, job
):
    flipped_labels = {
        name: F.expr(f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    jobs.read_table(spark, sample_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_ordered_by_id(
        job(spark, str(tmp_path)), "score"
    ) == collect_ordered_by_id(job(spark, sample_dir), "score")
