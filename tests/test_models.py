"""Test fitted models against NumPy reference implementations or on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.models import additive, centres, duration, fitting, fraud, segments
from tallyard.sources.datasets import CITIES, ROADWORKS, TRANSACTIONS
from tallyard.sources.files import literal_table
from tests.support import (
    assert_same_rows,
    haversine_km,
    has_valid_coordinates,
    read_rows,
)


def least_squares_cells(rows):
    """Return the count, mean and additive fit for each ``(a, b)`` in ``(a, b, value)`` rows."""
    if not rows:
        return []
    levels = sorted({(factor, row[factor]) for row in rows for factor in (0, 1)})
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows],
        dtype=float,
    )
    fitted = design @ np.linalg.lstsq(design, np.array([row[2] for row in rows]))[0]
    cells = defaultdict(list)
    for (a, b, value), prediction in zip(rows, fitted):
        cells[a, b].append((value, prediction))
    return [
        (*cell, len(pairs), *np.mean(pairs, axis=0).tolist())
        for cell, pairs in cells.items()
    ]


def test_job_and_category_effects_match_least_squares_fit(spark, data_dir):
    rows = [
        (row["job"], row["category"], row["amt"])
        for row in read_rows(data_dir, TRANSACTIONS)
    ]
    expected = least_squares_cells([row for row in rows if None not in row])
    assert_same_rows(
        additive.job_category_amount_model(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("max_direct_columns", [100, 1])
def test_both_solvers_fit_disconnected_design(spark, max_direct_columns):
    rng = np.random.default_rng(1)
    rows = [
        (f"r{rng.integers(12)}", f"c{rng.integers(4)}", rng.normal(50, 20))
        for _ in range(60)
    ]
    rows += [("island", "x", 1.0), ("island", "y", 9.0), ("alone", "z", -4.0)]
    df = literal_table(spark, rows, "a string, b string, value double")
    fitted_df = additive.fit_additive(df, "a", "b", "value", max_direct_columns)
    assert_same_rows(fitted_df.collect(), least_squares_cells(rows))


def test_centroids_match_ten_k_means_iterations(spark, data_dir):
    cities = [
        row
        for row in read_rows(data_dir, CITIES)
        if has_valid_coordinates(row["lat"], row["lng"])
    ]
    cities.sort(
        key=lambda row: (
            row["population"] is None,
            -(row["population"] or 0),
            row["city_id"],
        )
    )
    centroids = [(row["lat"], row["lng"]) for row in cities[:10]]
    starts = [
        (row["start_lat"], row["start_lng"]) for row in read_rows(data_dir, ROADWORKS)
    ]
    points = np.array(
        [start for start in starts if has_valid_coordinates(*start)]
    ).reshape(-1, 2)
    lat, lng = np.radians(points).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    for _ in range(10 if centroids else 0):
        labels = haversine_km(points, centroids).round(9).argmin(axis=1)
        for label in set(labels):
            x, y, z = vectors[labels == label].sum(axis=0)
            centroids[label] = np.degrees(
                [math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]
            ).tolist()

    expected = [
        (n + 1, *centroid, int((labels == n).sum()))
        for n, centroid in enumerate(centroids)
    ]
    assert_same_rows(centres.roadwork_centres(spark, data_dir).collect(), expected)


def test_centroid_is_unchanged_when_vectors_sum_to_zero(spark):
    points_df = literal_table(
        spark, [(0.0, 90.0), (0.0, -90.0)], "lat double, lng double"
    )
    centroids_df = centres.fit_centroids(
        points_df, ("lat", "lng"), [(1.0, 0.0, 0.0)], steps=2
    )
    assert centroids_df.collect() == [(1, 0.0, 0.0, 2)]


def assert_valid_segments(result, rows, k):
    """Assert that segments of ``(key, category)`` rows converged and explain share variance."""
    counts = defaultdict(Counter)
    for key, category in rows:
        counts[key][category] += 1
    assert sorted(row[:2] for row in result) == sorted(
        (key, counter.total()) for key, counter in counts.items()
    )
    categories = sorted({category for _, category in rows})
    shares = np.array(
        [[counts[key][name] / total for name in categories] for key, total, _ in result]
    )
    labels = np.array([row.segment for row in result])
    distinct_count = len(set(map(tuple, shares)))
    assert set(labels) == set(range(min(k, distinct_count)))
    assert len(set(zip(map(tuple, shares), labels))) == distinct_count
    if distinct_count > 1:
        centroids = np.array(
            [
                shares[labels == label].mean(axis=0)
                for label in range(min(k, distinct_count))
            ]
        )
        distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(shares)), labels]
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
        assert (
            assigned_distances.sum()
            <= 0.9 * ((shares - shares.mean(axis=0)) ** 2).sum()
        )


def test_card_segments_converge_and_explain_variance(spark, data_dir):
    rows = [
        (row["cc_number"], row["category"]) for row in read_rows(data_dir, TRANSACTIONS)
    ]
    result = segments.card_spending_segments(spark, data_dir).collect()
    assert_valid_segments(result, [row for row in rows if None not in row], 5)


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_segments_separate_rare_share_vectors_from_dominant_one(spark, mixes):
    rows = [(f"common {n}", "a") for n in range(300)]
    for rare_id in range(1, mixes):
        rows += [(f"rare {rare_id}", "a")] * 100 * rare_id + [(f"rare {rare_id}", "b")]
    df = literal_table(spark, rows, "key string, category string")
    assert_valid_segments(
        segments.segment_by_category_share(df, "key", "category", 5, seed=1).collect(),
        rows,
        5,
    )


def test_segments_separate_share_vectors_differing_only_in_rare_categories(spark):
    rows = [("broad", f"common {n}") for n in range(600)] * 2
    rows += [(f"narrow {n}", f"rare {n}") for n in range(4)]
    df = literal_table(spark, rows, "key string, category string")
    assert_valid_segments(
        segments.segment_by_category_share(df, "key", "category", 5, 1).collect(),
        rows,
        5,
    )


def test_fraud_model_weights_each_known_category_and_ignores_unseen_ones(spark):
    def make_payments(pairs):
        rows = [(n, datetime(2019, 1, 1), 10.0, *pair) for n, pair in enumerate(pairs)]
        schema = "txn_id bigint, ts timestamp_ntz, amt double, category string, is_fraud boolean"
        return literal_table(spark, rows, schema)

    legitimate, frauds = (
        [(f"{label} {n}", label) for n in range(300)] for label in (False, True)
    )
    unseen = [(None, None), *((f"unseen {n}", None) for n in range(50))]
    scores = defaultdict(set)
    train_df = make_payments(legitimate * 8 + frauds * 4)
    test_df = make_payments(legitimate + frauds + unseen)
    for row in fraud.score_payments(train_df, test_df).collect():
        scores[row.is_fraud].add(row.fraud_score)
    (baseline_score,) = scores[None]
    assert max(scores[False]) < baseline_score < min(scores[True])


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        fraud.fraud_score_model(spark, sample_dir)


def test_fraud_scores_rank_held_out_frauds_first(spark, larger_dir, tmp_path):
    results = fraud.score_fraud(spark, TRANSACTIONS.path(larger_dir), str(tmp_path))

    scores = results["scores"].collect()
    positives = np.array([row.fraud_score for row in scores if row.is_fraud])[:, None]
    negatives = np.array([row.fraud_score for row in scores if row.is_fraud is False])
    auc = (positives > negatives).mean() + (positives == negatives).mean() / 2
    assert auc >= 0.85
    assert_same_rows(
        results["quality"].collect(),
        [(len(positives) + len(negatives), len(positives), float(auc))],
    )


def test_every_held_out_payment_gets_one_score(spark, data_dir):
    rows = read_rows(data_dir, TRANSACTIONS)
    test_rows = {
        (row["txn_id"], row["is_fraud"])
        for row in rows
        if row["ts"] and row["ts"].year >= 2020
    }
    scores = fraud.fraud_score_model(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in scores], test_rows)
    assert all(0 <= row.fraud_score <= 1 for row in scores)


def test_fraud_scores_ignore_held_out_labels(spark, sample_dir):
    payments = TRANSACTIONS.read(spark, sample_dir)
    train_df = payments.filter("year(ts) < 2020")
    test_df = payments.filter("year(ts) = 2020")
    original_scores, flipped_scores = (
        fraud.score_payments(train_df, df).drop("is_fraud").collect()
        for df in (test_df, test_df.withColumn("is_fraud", ~F.col("is_fraud")))
    )
    assert_same_rows(original_scores, flipped_scores)


def test_fraud_scores_are_constant_with_single_class_training_data(spark, sample_dir):
    payments = TRANSACTIONS.read(spark, sample_dir)
    scores_df = fraud.score_payments(payments.filter("NOT is_fraud"), payments)
    assert scores_df.select("fraud_score").distinct().count() == 1


def period_days(work):
    if (
        work["start_time"]
        and work["end_time"]
        and work["end_time"] >= work["start_time"]
    ):
        return (work["end_time"].date() - work["start_time"].date()).days
    return None


def split_roadworks_by_time(data_dir):
    works = [row for row in read_rows(data_dir, ROADWORKS) if row["start_time"]]
    cutoff = datetime(2021, 1, 1)
    return [w for w in works if w["start_time"] < cutoff], [
        w for w in works if w["start_time"] >= cutoff
    ]


def test_duration_model_beats_median_baseline_on_held_out_roadworks(
    spark, larger_dir, tmp_path
):
    results = duration.predict_durations(
        spark, ROADWORKS.path(larger_dir), str(tmp_path)
    )

    train_rows, _ = split_roadworks_by_time(larger_dir)
    median = np.median(
        [days for days in map(period_days, train_rows) if days is not None]
    )
    eval_rows = (
        results["predictions"]
        .dropna()
        .select("period_days", "predicted_days")
        .collect()
    )
    actual, predicted = np.log1p(eval_rows).T
    errors = [
        float(np.abs(estimate - actual).mean())
        for estimate in (predicted, np.log1p(median))
    ]
    assert errors[0] <= 0.6 * errors[1]
    assert_same_rows(results["quality"].collect(), [(len(eval_rows), *errors)])


def test_every_held_out_roadwork_gets_one_prediction(spark, data_dir):
    _, test_rows = split_roadworks_by_time(data_dir)
    predictions = duration.roadwork_duration_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(w["work_id"], period_days(w)) for w in test_rows],
    )
    assert all(0 <= row.predicted_days < math.inf for row in predictions)


def test_predictions_ignore_held_out_end_times(spark, sample_dir):
    works = ROADWORKS.read(spark, sample_dir)
    train_df = works.filter("year(start_time) < 2021")
    test_df = works.filter("year(start_time) = 2021")
    original_predictions, masked_predictions = (
        duration.predict_days(train_df, df).drop("period_days").collect()
        for df in (test_df, test_df.withColumn("end_time", F.col("start_time")))
    )
    assert_same_rows(original_predictions, masked_predictions)


@pytest.mark.parametrize("days", [0, 4])
def test_duration_model_fits_single_row_with_null_features(spark, sample_dir, days):
    train_row = (1, datetime(2020, 1, 1), datetime(2020, 1, 1 + days), None, None)
    schema = """work_id long, start_time timestamp_ntz, end_time timestamp_ntz,
                distance_mi double, description string"""
    predictions_df = duration.predict_days(
        literal_table(spark, [train_row], schema), ROADWORKS.read(spark, sample_dir)
    )
    assert all(
        row.predicted_days == pytest.approx(days) for row in predictions_df.collect()
    )


def test_duration_model_learns_rare_description_term(spark):
    start = datetime(2020, 1, 1)
    samples = [
        ("viaduct", 200),
        *[("pothole", 2), ("paving", 9), ("signs", 1)] * 333,
    ] * 40
    rows = [
        (n, start, start + timedelta(days), 1.0, term)
        for n, (term, days) in enumerate(samples)
    ]
    schema = """work_id long, start_time timestamp_ntz, end_time timestamp_ntz,
                distance_mi double, description string"""
    works = literal_table(spark, rows, schema)
    assert (
        duration.predict_days(works, works.filter("work_id = 0")).first().predicted_days
        > 100
    )
