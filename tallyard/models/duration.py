"""Predict the duration of newly reported roadworks.

A ridge regression predicts ln(1 + days) from the road segment length and the description, which
indicates the type of work. The description is encoded as a sparse bag-of-words vector.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.functions.dates import non_negative_duration_days
from tallyard.models.fitting import fit_to_convergence
from tallyard.operators.skew import ensure_parallelism
from tallyard.sources.datasets import ROADWORKS
from tallyard.sources.files import read_export, write_outputs
from tallyard.workspace import cached, new_scratch_path

PREDICT_FROM = date(2021, 1, 1)

# Shrinks each word's coefficient towards zero, like this many pseudo-observations. Words seen once
# or twice have little effect, but a few dozen reports are enough to learn a rare type of work.
_L2_PENALTY = 5.0


def _with_features(roadworks_df: DataFrame) -> DataFrame:
    miles = F.when(F.col("distance_mi") >= 0, F.col("distance_mi"))
    text = F.lower(F.coalesce("description", F.lit("")))
    return roadworks_df.select(
        "work_id",
        non_negative_duration_days("start_time", "end_time").alias("period_days"),
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0).alias("words"),
        F.zeroifnull(F.log(miles + 0.01)).alias("log_miles"),
        miles.isNull().alias("unmeasured"),
    )


def predict_days(history_df: DataFrame, roadworks_df: DataFrame) -> DataFrame:
    """Train on ``history_df`` rows with a known duration and score ``roadworks_df``.

    The output includes ``predicted_days`` and the baseline ``median_days`` (the training median).
    Both are 0 if there is no training data.
    """
    labelled_df = _with_features(history_df).filter(all_not_null("period_days"))
    scoring_df = _with_features(roadworks_df)
    predicted_days = F.lit(0.0)
    with cached(labelled_df.withColumn("label", F.log1p("period_days"))) as train_df:
        # The exact median stores a count per distinct duration, so the date range bounds memory.
        count, median, max_label = train_df.agg(
            F.count("*"), F.median("period_days"), F.max("label")
        ).first()
        if count:
            vectorizer = CountVectorizer(
                inputCol="words",
                outputCol="word_flags",
                binary=True,
                vocabSize=2**31 - 1,
            )
            assembler = VectorAssembler(
                inputCols=["word_flags", "log_miles", "unmeasured"],
                outputCol="features",
            )
            encoder = Pipeline(stages=[vectorizer, assembler]).fit(train_df)
            regression = LinearRegression(
                solver="l-bfgs",
                regParam=_L2_PENALTY / count,
                standardization=False,
                tol=1e-4,
            )
            model = fit_to_convergence(regression, encoder.transform(train_df))
            scoring_df = model.transform(encoder.transform(scoring_df))
            predicted_days = F.expm1(
                F.least(F.greatest("prediction", F.lit(0.0)), F.lit(max_label))
            )
    return scoring_df.select(
        "work_id",
        "period_days",
        predicted_days.alias("predicted_days"),
        F.lit(median or 0.0).alias("median_days"),
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return one row with ``timed_count`` and the model and baseline MAE in ln(1 + days)."""

    def log_scale_mae(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("period_days")))

    return predictions_df.agg(
        F.count("period_days").alias("timed_count"),
        log_scale_mae("predicted_days").alias("model_error"),
        log_scale_mae("median_days").alias("median_error"),
    )


def predict_durations(
    spark: SparkSession, source: str, output: str, predict_from: date = PREDICT_FROM
) -> dict[str, DataFrame]:
    """Train on an export's roadworks that start before ``predict_from`` and score the later ones.

    Write ``predictions`` and ``quality``, which compares model error with the median baseline.
    """
    roadworks_df = read_export(spark, source, ROADWORKS)
    is_holdout = F.col("start_time") >= F.lit(predict_from).cast("timestamp_ntz")
    predictions_df = predict_days(
        ensure_parallelism(roadworks_df.filter(~is_holdout)),
        roadworks_df.filter(is_holdout),
    )
    outputs = write_outputs(output, {"predictions": predictions_df})
    return outputs | write_outputs(
        output, {"quality": evaluate_predictions(outputs["predictions"])}
    )


def roadwork_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``predict_durations`` on the roadworks table and return the predictions."""
    outputs = predict_durations(
        spark, ROADWORKS.path(data_dir), new_scratch_path(spark, "durations")
    )
    return outputs["predictions"].drop("median_days")
