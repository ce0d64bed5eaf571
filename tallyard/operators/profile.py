"""Typed summary statistics for numeric columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.ordering import running_total
from tallyard.workspace import checkpoint_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = (
    "value_count",
    "null_count",
    "mean_value",
    "stddev_value",
    "min_value",
    *QUARTILES,
    "max_value",
)


def approx_quartiles(value: str, rank_error: float = 0.0005) -> list[Column]:
    """Return aggregate expressions for approximate ``QUARTILES``.

    Each result is an observed value within ``rank_error`` * n ranks of the true quartile.
    """
    return _quartile_columns(
        F.percentile_approx(value, list(QUARTILES.values()), round(1 / rank_error))
    )


def counted_quartiles(value: str) -> list[Column]:
    """Return ``QUARTILES`` aggregates for a low-cardinality integer column, such as a year.

    Per-value counts are exact and, at low cardinality, much smaller than a sketch.
    """
    fractions = ", ".join(map(str, QUARTILES.values()))
    percentiles = F.expr(
        f"percentile_disc(array({fractions})) WITHIN GROUP (ORDER BY `{value}`)"
    )
    return _quartile_columns(percentiles.cast("array<int>"))


def _quartile_columns(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def profile(
    df: DataFrame,
    cols: Sequence[str],
    stats: Sequence[str] = STATISTICS,
    exact: bool = False,
    quartiles: Callable[[str], list[Column]] = approx_quartiles,
) -> DataFrame:
    """Return one row per column with its ``column_name`` and the selected ``STATISTICS``.

    The ``quartiles`` aggregates run in the same pass. If ``exact`` is set, quartiles are instead
    linearly interpolated between adjacent values. All other statistics are always exact.
    """
    stats_structs = (
        _column_stats(name, [] if exact else quartiles(name)) for name in cols
    )
    summary = df.agg(F.array(*stats_structs).alias("rows")).select(F.inline("rows"))
    if exact and not QUARTILES.keys().isdisjoint(stats):
        summary = checkpoint_df(summary)
        quartiles_df = _exact_quartiles(
            df, cols, summary.select("column_name", "value_count")
        )
        # Safe to broadcast: one row per profiled column.
        summary = summary.join(F.broadcast(quartiles_df), "column_name", "left")
    return summary.select("column_name", *stats)


def _column_stats(name: str, quartiles: list[Column]) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(name).alias("value_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        F.avg(name).cast("double").alias("mean_value"),
        F.stddev_samp(name).alias("stddev_value"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
        *quartiles,
    )


def _exact_quartiles(
    df: DataFrame, cols: Sequence[str], non_null_counts: DataFrame
) -> DataFrame:
    """Compute exact quartiles from the cumulative frequencies of distinct values.

    Spark's ``percentile`` would collect all of a column's distinct values in one task.
    """
    frequencies = (
        df.select(*(F.col(name).cast("double") for name in cols))
        .unpivot([], list(cols), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = running_total(
        frequencies, ["column_name"], ["value"], "copies", "through"
    )

    def value_at(index: Column) -> Column:
        contains_index = (F.col("through") - F.col("copies") <= index) & (
            index < F.col("through")
        )
        return F.max(F.when(contains_index, F.col("value")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("value_count") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    # Safe to broadcast: ``non_null_counts`` has one row per profiled column.
    return (
        cumulative_counts.join(F.broadcast(non_null_counts), "column_name")
        .groupBy("column_name", "value_count")
        .agg(
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in QUARTILES.items()
            )
        )
        .drop("value_count")
    )
