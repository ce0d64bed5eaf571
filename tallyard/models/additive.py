"""Least-squares fit of a two-way additive model: value = row effect + column effect.

Cell counts and means are sufficient statistics, so the input is scanned once. Given the column
effects, each optimal row effect is the weighted mean of that row's residuals, which leaves the
column effects as the only unknowns. They are solved directly at low cardinality, and otherwise by
the conjugate gradient method on DataFrames.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.operators.skew import Lookup
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.workspace import checkpoint_df, stage_to_parquet

# Maximum dimension of the square matrix that the direct solver collects to the driver (2 MB).
MAX_DIRECT_COLUMNS = 500

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-12


def fit_additive(
    df: DataFrame,
    row_factor: str,
    column_factor: str,
    value: str,
    max_direct_columns: int = MAX_DIRECT_COLUMNS,
) -> DataFrame:
    """Fit the model and return ``row_count``, ``mean_value`` and ``fitted_value`` for each cell.

    Rows with a null factor or value are dropped. Pass the lower-cardinality factor as
    ``column_factor`` for efficiency; the result is the same either way.
    """
    cells_df = checkpoint_df(
        df.filter(all_not_null(row_factor, column_factor, value))
        .groupBy(F.col(row_factor).alias("row"), F.col(column_factor).alias("column"))
        .agg(F.count("*").alias("weight"), F.avg(value).alias("mean"))
    )
    levels = [
        level
        for (level,) in cells_df.select("column")
        .distinct()
        .take(max_direct_columns + 1)
    ]
    if 0 < len(levels) <= max_direct_columns:
        fitted_df = _fit_directly(cells_df, sorted(levels))
    else:
        fitted_df = _fit_iteratively(cells_df)
    return fitted_df.select("row", "column", "weight", "mean", "fitted").toDF(
        row_factor, column_factor, "row_count", "mean_value", "fitted_value"
    )


def _fit_directly(cells_df: DataFrame, levels: list) -> DataFrame:
    """Aggregate the normal equations for the column effects and solve them on the driver.

    Each ``row`` window partition holds at most one cell per level.
    """
    row_window = Window.partitionBy("row")
    weight = F.col("weight")

    def row_mean(value: Column) -> Column:
        return F.sum(weight * value).over(row_window) / F.sum(weight).over(row_window)

    cells_df = cells_df.withColumn(
        "at", F.array_position(F.lit(levels), F.col("column")).cast("int")
    )
    normalized_weights = F.transform(
        F.sequence(F.lit(1), F.lit(len(levels))),
        lambda index: F.zeroifnull(F.try_element_at("row_weights", index))
        / F.col("row_weight"),
    )
    equations_df = (
        cells_df.withColumns(
            {
                "row_weights": F.map_from_entries(
                    F.collect_list(F.struct("at", weight)).over(row_window)
                ),
                "row_weight": F.sum(weight).over(row_window),
                "excess": F.col("mean") - row_mean(F.col("mean")),
            }
        )
        .groupBy("at")
        .agg(
            Summarizer.sum(
                array_to_vector(normalized_weights), weight.cast("double")
            ).alias("overlap"),
            F.sum(weight * F.col("excess")).alias("excess"),
        )
    )
    _, overlap_vectors, rhs = zip(*sorted(equations_df.collect()))
    overlap = np.array([vector.toArray() for vector in overlap_vectors])
    np.fill_diagonal(overlap, 0)
    effects = np.linalg.lstsq(np.diag(overlap.sum(axis=1)) - overlap, np.array(rhs))[0]

    effect = F.element_at(F.lit(effects.tolist()), F.col("at"))
    return cells_df.withColumn("fitted", effect + row_mean(F.col("mean") - effect))


def _fit_iteratively(cells_df: DataFrame) -> DataFrame:
    """Run conjugate gradient until the weighted mean ``residual`` is zero per row and column."""
    weight, residual, mean_residual, step = map(
        F.col, ("weight", "residual", "pull", "step")
    )

    def with_group_mean(
        df: DataFrame, group_col: str, value: Column, output_col: str
    ) -> DataFrame:
        means_df = df.groupBy(group_col).agg(
            (F.sum(weight * value) / F.sum(weight)).alias(output_col)
        )
        return Lookup(means_df, [group_col]).attach(df.drop(output_col))

    def sum_squares(df: DataFrame, value: Column) -> float:
        return df.agg(F.sum(weight * value * value)).first()[0] or 0.0

    threshold = _TOLERANCE**2 * sum_squares(cells_df, F.col("mean"))
    state_df = with_group_mean(cells_df, "row", F.col("mean"), "in_row").withColumns(
        {"residual": F.col("mean") - F.col("in_row"), "step": F.lit(0.0)}
    )
    prev_norm_sq = float("inf")
    for _ in range(_MAX_ITERATIONS):
        state_df = with_group_mean(state_df, "column", residual, "pull")
        norm_sq = sum_squares(state_df, mean_residual)
        if norm_sq <= threshold:
            return state_df.withColumn("fitted", F.col("mean") - residual)
        direction = mean_residual - F.col("in_row") + step * (norm_sq / prev_norm_sq)
        state_df = stage_to_parquet(
            with_group_mean(state_df, "row", mean_residual, "in_row").withColumn(
                "step", direction
            )
        )
        state_df = state_df.withColumn(
            "residual", residual - step * (norm_sq / sum_squares(state_df, step))
        )
        prev_norm_sq = norm_sq
    raise RuntimeError(
        f"the additive fit did not converge in {_MAX_ITERATIONS} iterations"
    )


def job_category_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit transaction amounts as an occupation effect plus a category effect."""
    fitted_df = fit_additive(
        TRANSACTIONS.read(spark, data_dir), "job", "category", "amt"
    )
    return fitted_df.toDF("job", "category", "txn_count", "mean_amt", "fitted_amt")
