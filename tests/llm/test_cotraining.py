"""Tests for co-training, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.llm.cotraining import CotrainingSettings, classify_quality, cotrain
from tallyard.llm.logistic import fit_logistic, sigmoid
from tallyard.llm.tables import read_documents, read_table
from tallyard.sources.files import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = fit_logistic(
        features, rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_predicts_held_out_labels_on_sample_data(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    scored = classify_quality(
        read_documents(spark, larger_dir), labels.filter(~is_held_out)
    )
    rows = scored.join(labels.filter(is_held_out), "doc_id").collect()
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) >= 0.97
    assert np.mean([(row.toxic_score > 0.5) == row.toxic for row in rows]) >= 0.95
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97


def test_cotraining_learns_features_absent_from_labelled_data(spark):
    # The labelled data covers two sources and one predictive word. The second word can only be
    # learnt from the source view, and the other two sources only from the text view.
    rng, rows, true_labels = random.Random(1), [], {}
    for doc_id in range(900):
        label, is_labelled = doc_id % 2, doc_id < 200
        word = "aaaa" if is_labelled or rng.random() < 0.5 else "bbbb"
        source = f"{label}-{0 if is_labelled else rng.randrange(2)}"
        rows.append(
            (doc_id, f"{generate_text(doc_id, 30)} {word}{'xy'[label]}", source)
        )
        true_labels[doc_id] = label
    corpus = literal_table(spark, rows, "doc_id bigint, text string, source string")
    labels = literal_table(
        spark, list(true_labels.items())[:200], "doc_id bigint, good int"
    )

    def compute_accuracies(rounds):
        settings = CotrainingSettings(rounds=rounds, per_round=150)
        scored = (
            cotrain(corpus, labels, ["good"], settings)
            .score(corpus)
            .filter("doc_id >= 200")
        )
        return np.mean(
            [
                [(s > 0.5) == true_labels[row[0]] for s in row[3:]]
                for row in scored.collect()
            ],
            0,
        )

    assert (compute_accuracies(0) < 0.92).all()
    assert (compute_accuracies(2) > 0.99).all()


@pytest.mark.parametrize(
    "labels",
    [[], [(9004, 1, 0), (9004, 0, 1), (9005, None, None), (None, 0, 1), (1, 0, 1)]],
    ids=["no labels", "ties, nulls and strangers"],
)
def test_keeps_all_documents_when_no_labels_are_usable(spark, labels):
    labels_df = literal_table(spark, labels, "doc_id bigint, quality int, toxic int")
    scored = classify_quality(
        make_documents_df(spark, EDGE_CASE_ROWS),
        labels_df,
        CotrainingSettings(rounds=1),
    )
    predictions = scored.select("quality_score", "toxic_score", "kept").collect()
    assert predictions == [(0.5, 0.5, True)] * len(EDGE_CASE_ROWS)
