"""Scoring documents by co-training a content classifier and a page-metadata classifier.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training", 1998. Both
views of every document are computed once and stored. In each round Spark scores all unlabelled
documents with both classifiers, and each classifier's most confident predictions become
pseudo-labels for the other. Confidence is calibrated on true labels only, so an uninformative view
produces no pseudo-labels.

Fitting needs only a bounded sample: at most ``max_labelled`` labelled documents, and ``per_round``
more for each target, view, class and round.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.frames import (
    nest_columns,
    expand_struct,
    flat_map_texts,
    make_text_udf,
    unnest_columns,
)
from tallyard.llm.logistic import fit_logistic, sigmoid
from tallyard.llm.views import (
    FEATURE_COLUMNS,
    VIEWS,
    ViewClassifier,
    describe,
    unpack_views,
)
from tallyard.operators.ranking import top_k_per_group
from tallyard.workspace import stage_to_parquet

_NUM_FOLDS = 3


@dataclass(frozen=True)
class CotrainingSettings:
    """Input columns and training limits for co-training. Missing metadata columns are skipped."""

    categories: Sequence[str] = ("source", "lang")
    measures: Sequence[str] = ("n_chars",)
    rounds: int = 3
    per_round: int = 100
    min_confidence: float = 0.95
    max_labelled: int = 6000
    id_col: str = "doc_id"
    text_col: str = "text"


class ViewEnsemble:
    """A stacked ensemble for one target, with a calibrated classifier for each view.

    ``pseudo_labels`` has one array per view. NaN marks a missing true label or pseudo-label.
    """

    def __init__(self, views, true_labels, pseudo_labels):
        is_labelled = ~np.isnan(true_labels)
        fold_ids = np.where(is_labelled, is_labelled.cumsum() % _NUM_FOLDS, -1)
        self.classifiers = []
        self.calibrations = []
        out_of_fold_logits = []
        self.n_taught = dict(
            zip(
                VIEWS,
                (int((~np.isnan(view_labels)).sum()) for view_labels in pseudo_labels),
            )
        )
        for view, view_labels in zip(views, pseudo_labels):
            labels = np.where(is_labelled, true_labels, view_labels)
            logits = np.zeros(len(labels))
            for fold in range(_NUM_FOLDS):
                logits[fold_ids == fold] = _fit_view_classifier(
                    view, labels, fold_ids != fold
                )(view.rows(fold_ids == fold))
            self.classifiers.append(_fit_view_classifier(view, labels, True))
            self.calibrations.append(
                fit_logistic(logits[is_labelled, None], true_labels[is_labelled])
            )
            out_of_fold_logits.append(self.calibrations[-1](logits[is_labelled, None]))
        self.combination = fit_logistic(
            np.column_stack(out_of_fold_logits), true_labels[is_labelled], ridge=1.0
        )

    def opinions(self, views) -> np.ndarray:
        """Return calibrated log odds, with one column per view."""
        stages = zip(self.calibrations, self.classifiers, views)
        return np.column_stack(
            [
                calibrator(classifier(view)[:, None])
                for calibrator, classifier, view in stages
            ]
        )


def _fit_view_classifier(view, labels, train_mask):
    mask = ~np.isnan(labels) & train_mask
    return ViewClassifier(view.rows(mask), labels[mask])


@dataclass(frozen=True)
class CotrainedModel:
    """A fitted model with one ``ViewEnsemble`` per target."""

    committees: dict[str, ViewEnsemble]
    settings: CotrainingSettings

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the probabilities ``<target>_score`` and each view's ``<target>_<view>_score``.

        Null text is treated as empty, a null category as a separate category and a null measure as
        zero. Rows are scored independently. Existing columns with the output names are overwritten.
        """
        score_columns = [
            f"{t}{suffix}_score"
            for t in self.committees
            for suffix in ("", "_content", "_page")
        ]

        def score_batch(*columns):
            views = unpack_views(
                list(describe(*columns).values()), len(self.settings.measures)
            )
            logits = []
            for ensemble in self.committees.values():
                view_logits = ensemble.opinions(views)
                logits += [ensemble.combination(view_logits), *view_logits.T]
            return dict(zip(score_columns, map(sigmoid, logits)))

        score_udf = make_text_udf(
            score_batch, ", ".join(f"`{name}` double" for name in score_columns)
        )
        return unnest_columns(
            _prepare_inputs(documents, self.settings),
            score_udf("text", "categories", "measures"),
        )


def cotrain(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    settings: CotrainingSettings = CotrainingSettings(),
) -> CotrainedModel:
    """Co-train on labelled and unlabelled documents for each binary label column in ``targets``.

    Multiple labels for one id are resolved by majority vote. Ties and nulls count as unlabelled,
    and labels with no matching document are ignored. With no labels at all, every score is 0.5.
    """
    doc_id = F.col("row")[settings.id_col]
    features_udf = make_text_udf(
        describe, ", ".join(f"{name} binary" for name in FEATURE_COLUMNS)
    )
    features_df = stage_to_parquet(
        _prepare_inputs(documents, settings).select(
            doc_id.alias("id"),
            F.xxhash64(doc_id, "text", "categories", "measures").alias("key"),
            F.xxhash64("text").alias("text_hash"),
            expand_struct(features_udf("text", "categories", "measures")),
        )
    )
    labelled_df = stage_to_parquet(
        _sample_labelled(features_df, labels, targets, settings)
    )
    training_set = _TrainingSet(targets, len(settings.measures))
    training_set.add(features_df, labelled_df)
    training_keys_df = labelled_df.select("key")
    for _ in range(settings.rounds):
        unlabelled_df = features_df.join(
            F.broadcast(training_keys_df), "key", "left_anti"
        )
        pseudo_labels_df = stage_to_parquet(
            _select_pseudo_labels(unlabelled_df, training_set.fit(), settings)
        )
        training_set.add(features_df, pseudo_labels_df)
        training_keys_df = training_keys_df.union(pseudo_labels_df.select("key"))
    return CotrainedModel(training_set.fit(), settings)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CotrainingSettings = CotrainingSettings(),
) -> DataFrame:
    """Score every document for the labels ``quality`` and ``toxic``, and add a ``kept`` flag.

    A document is kept if its quality score is at least 0.5 and its toxicity score is at most 0.5.
    See ``cotrain`` for label edge cases and ``CotrainedModel.score`` for row edge cases. Text is
    never truncated, and empty input produces no rows.
    """
    scored_df = cotrain(documents, labels, ("quality", "toxic"), settings).score(
        documents
    )
    is_high_quality = F.col("quality_score") >= 0.5
    is_toxic = F.col("toxic_score") > 0.5
    return scored_df.withColumn("kept", is_high_quality & ~is_toxic)


def _prepare_inputs(documents, settings):
    def cast_or_null(name, data_type):
        return (F.col(name) if name in documents.columns else F.lit(None)).try_cast(
            data_type
        )

    categories = (
        F.hash(F.lit(name), cast_or_null(name, "string"))
        for name in settings.categories
    )
    measures = (cast_or_null(name, "double") for name in settings.measures)
    return nest_columns(
        documents,
        settings.text_col,
        F.array(*categories).cast("array<int>").alias("categories"),
        F.array(*measures).cast("array<double>").alias("measures"),
    )


def _sample_labelled(features_df, labels, targets, settings):
    """Deduplicate labelled texts and return ``(key, lessons)`` for those with the lowest hashes."""

    def majority_vote(target):
        positive_ratio = F.avg((F.col(target).cast("int") > 0).cast("int"))
        label = F.when(positive_ratio != 0.5, positive_ratio > 0.5).alias("label")
        return F.struct(
            F.lit(target).alias("target"), F.lit("truth").alias("pupil"), label
        )

    valid_labels = F.filter(
        F.array(*map(majority_vote, targets)), lambda x: x["label"].isNotNull()
    )
    resolved_df = labels.groupBy(F.col(settings.id_col).alias("id")).agg(
        valid_labels.alias("lessons")
    )
    matched_df = (
        features_df.select("id", "key", "text_hash").distinct().join(resolved_df, "id")
    )
    by_text = matched_df.filter(F.size("lessons") > 0).groupBy("text_hash")
    deduplicated_df = by_text.agg(
        F.min("key").alias("key"), F.min_by("lessons", "key").alias("lessons")
    )
    return (
        deduplicated_df.orderBy("text_hash")
        .limit(settings.max_labelled)
        .drop("text_hash")
    )


def _select_pseudo_labels(unlabelled_df, committees, settings):
    """Return ``(key, lessons)`` with each view's most confident pseudo-labels for the other."""
    propose = partial(_propose_pseudo_labels, committees, settings)
    schema = "key bigint, target string, pupil string, label boolean, confidence double"
    candidates_df = flat_map_texts(
        unlabelled_df.select(*FEATURE_COLUMNS, "key"), propose, schema
    )
    label_columns = ["target", "pupil", "label"]
    top_k_df = top_k_per_group(
        candidates_df, label_columns, "confidence", settings.per_round, ["key"]
    )
    return top_k_df.groupBy("key").agg(
        F.collect_set(F.struct(*label_columns)).alias("lessons")
    )


def _propose_pseudo_labels(committees, settings, *columns):
    views = unpack_views(columns[:-1], len(settings.measures))
    keys = columns[-1]
    candidates = {"key": [], "target": [], "pupil": [], "label": [], "confidence": []}
    for target, ensemble in committees.items():
        for student_view, logits in zip(
            reversed(VIEWS), ensemble.opinions(views).round(9).T
        ):
            for i in np.flatnonzero(sigmoid(np.abs(logits)) >= settings.min_confidence):
                candidate = keys[i], target, student_view, logits[i] > 0, abs(logits[i])
                for column, value in zip(candidates.values(), candidate):
                    column.append(value)
    return candidates


class _TrainingSet:
    """A bounded set of training examples, collected to the driver to fit the classifiers."""

    def __init__(self, targets, n_measures):
        self.targets = targets
        self.n_measures = n_measures
        self.rows = []

    def add(self, features_df, labels_df):
        rows = (
            features_df.join(F.broadcast(labels_df), "key")
            .dropDuplicates(["key"])
            .collect()
        )
        self.rows += sorted(rows, key=lambda row: row.key)

    def fit(self):
        views = unpack_views(
            [[row[name] for row in self.rows] for name in FEATURE_COLUMNS],
            self.n_measures,
        )
        labels = {
            (target, label_set): np.full(len(self.rows), np.nan)
            for target in self.targets
            for label_set in ("truth", *VIEWS)
        }
        for i, row in enumerate(self.rows):
            for target, label_set, label in row.lessons:
                labels[target, label_set][i] = label
        return {
            target: ViewEnsemble(
                views, labels[target, "truth"], [labels[target, v] for v in VIEWS]
            )
            for target in self.targets
        }
