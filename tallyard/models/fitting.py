"""Fit iterative estimators with a convergence check."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

MAX_ITERATIONS = 2000


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit to the estimator's tolerance. Raise ``RuntimeError`` if ``MAX_ITERATIONS`` is reached."""
    model = estimator.fit(train_df, {estimator.maxIter: MAX_ITERATIONS})
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return model
