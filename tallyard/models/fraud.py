"""Fraud scoring with a logistic regression trained on earlier, labelled payments.

The features are category, hour of day and binned log amount. All have low cardinality, so the
training data is aggregated into a small weighted table in one pass, and the cost of an optimiser
iteration is independent of the number of payments.
"""

from collections import Counter
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.models.categories import (
    build_category_index,
    sparse_entry,
    with_sparse_features,
)
from tallyard.models.fitting import fit_to_convergence
from tallyard.operators.merge import deduplicate_by_key
from tallyard.operators.skew import Lookup
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.sources.files import literal_table, read_export, write_outputs
from tallyard.workspace import checkpoint_df, new_scratch_path

SCORE_FROM = date(2020, 1, 1)

# Number of bins per unit of log amount. Adjacent bins are about 13% apart.
_BINS_PER_LOG_UNIT = 8
_HOURS_PER_DAY = 24
# L2 regularisation on the summed loss. It has less effect on categories with more payments.
_L2_PENALTY = 1.0


def _with_features(payments: DataFrame) -> DataFrame:
    """Extract the model features and deduplicate payments by ``txn_id``."""
    log_amt = F.rint(F.log1p(F.abs("amt")) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    features = payments.select(
        "txn_id",
        "is_fraud",
        "category",
        F.hour("ts").alias("hour"),
        log_amt.alias("log_amt"),
    )
    return deduplicate_by_key(features, "txn_id")


def _with_log_odds(payments: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit the model on the weighted ``training_df`` and add ``log_odds`` to each payment.

    Null or unseen categories and null hours contribute zero to the log odds.
    """
    category_index, num_categories = build_category_index(training_df, "category")
    amount_features = [F.zeroifnull("log_amt"), F.isnull("log_amt").cast("double")]
    hour_offset = len(amount_features)
    category_offset = len(amount_features) + _HOURS_PER_DAY
    entries = F.array(
        *(
            sparse_entry(F.lit(index), value)
            for index, value in enumerate(amount_features)
        ),
        sparse_entry(F.col("hour") + hour_offset, F.lit(1)),
        sparse_entry(F.col("place") + category_offset, F.lit(1)),
    )
    features_df = with_sparse_features(
        category_index.attach(training_df, "left"),
        F.filter(entries, lambda entry: entry["place"].isNotNull()),
        category_offset + num_categories,
    )
    reg_param = _L2_PENALTY / training_df.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = fit_to_convergence(estimator, features_df)

    coefs = model.coefficients.toArray()
    amount_coefs, hour_coefs, category_coefs = np.split(
        coefs, [hour_offset, category_offset]
    )
    coefs_df = literal_table(
        features_df.sparkSession,
        list(enumerate(category_coefs.tolist())),
        "place bigint, weight double",
    )
    log_odds = (
        F.zeroifnull(F.get(F.lit(hour_coefs), "hour"))
        + F.zeroifnull("weight")
        + sum(
            value * coef for value, coef in zip(amount_features, amount_coefs.tolist())
        )
        + model.intercept
    )
    joined_df = Lookup(
        category_index.table.join(coefs_df, "place"), ["category"]
    ).attach(payments, "left")
    return joined_df.withColumn("log_odds", log_odds)


def score_payments(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Train on the labelled rows of ``history`` and return a ``fraud_score`` for each payment.

    If the history does not contain both classes, no model is trained and every score is 0.5.
    """
    training_df = checkpoint_df(
        _with_features(history.filter(all_not_null("is_fraud")))
        .groupBy(
            "category",
            "hour",
            "log_amt",
            F.col("is_fraud").cast("double").alias("label"),
        )
        .count()
    )
    if training_df.agg(F.min("label") < F.max("label")).first()[0]:
        predictions = _with_log_odds(_with_features(payments), training_df)
    else:
        predictions = _with_features(payments).withColumn("log_odds", F.lit(0.0))
    score = 1 / (1 + F.exp(-F.col("log_odds")))
    return predictions.select("txn_id", "is_fraud", score.alias("fraud_score"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of metrics: ``labelled_count``, ``fraud_count`` and ``roc_area``.

    ``roc_area`` is the ROC AUC, or null unless both classes are present.
    """
    label = F.col("is_fraud").cast("double").alias("label")
    score_counts = checkpoint_df(
        scores.filter(all_not_null("is_fraud")).groupBy("fraud_score", label).count()
    )
    label_counts = Counter(dict(score_counts.groupBy("label").sum("count").collect()))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(score_counts) if len(label_counts) == 2 else None
    schema = "labelled_count bigint, fraud_count bigint, roc_area double"
    return literal_table(
        scores.sparkSession, [(label_counts.total(), label_counts[1.0], auc)], schema
    )


def score_fraud(
    spark: SparkSession, source: str, output: str, score_from: date = SCORE_FROM
) -> dict[str, DataFrame]:
    """Train on an export's payments before ``score_from`` and score those on or after it.

    Writes ``scores`` and their ``quality`` metrics, evaluated against the scoring period's labels.
    """
    payments = read_export(spark, source, TRANSACTIONS)
    in_scoring_period = F.col("ts") >= F.lit(score_from).cast("timestamp_ntz")
    scores = score_payments(
        payments.filter(~in_scoring_period), payments.filter(in_scoring_period)
    )
    outputs = write_outputs(output, {"scores": scores})
    return outputs | write_outputs(
        output, {"quality": evaluate_scores(outputs["scores"])}
    )


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``score_fraud`` on the payments table and return the scores."""
    return score_fraud(
        spark, TRANSACTIONS.path(data_dir), new_scratch_path(spark, "fraud")
    )["scores"]
