"""Grouped statistics with partial aggregation before the shuffle. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, all_not_null
from tallyard.operators.skew import Lookup
from tallyard.workspace import checkpoint_df


def group_counts(
    df: DataFrame, keys: Sequence[ColumnOrName], out: str = "row_count"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*keys).agg(F.count("*").alias(out))


def group_totals(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value_col: ColumnOrName,
    out: str = "total",
) -> DataFrame:
    """Sum ``value_col`` in each group. The total is null if all of the group's values are null."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(out))


def group_stats(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: ColumnOrName
) -> DataFrame:
    """Return each group's ``row_count``, ``mean_value``, ``min_value`` and ``max_value``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.avg(value_col).alias("mean_value"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    )


def yearly_stats(
    df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Compute ``group_stats`` for each group and calendar ``year`` of ``ts_col``."""
    return group_stats(df, [*keys, F.year(ts_col).alias("year")], value_col)


def length_stats(df: DataFrame, col: str) -> DataFrame:
    """Return one row of ``mean_length``, ``min_length`` and ``max_length``, in code points."""
    length = F.length(col)
    return df.agg(
        F.avg(length).alias("mean_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def group_deviation(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``value_count``, ``group_mean`` and ``deviation`` from ``overall_mean``."""
    groups = df.groupBy(*keys).agg(
        F.count(value_col).alias("value_count"), F.sum(value_col).alias("_sum")
    )
    overall_mean = groups.agg(
        F.try_divide(F.sum("_sum"), F.sum("value_count"))
    ).scalar()
    return groups.select(
        *keys,
        "value_count",
        F.try_divide("_sum", "value_count").alias("group_mean"),
        overall_mean.alias("overall_mean"),
    ).withColumn("deviation", F.col("group_mean") - F.col("overall_mean"))


def _group_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_count``, ``group_mean`` and ``squares`` (summed squared deviations) per group."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("value_count"),
        _stable_mean(value_col, F.avg(value_col)).alias("group_mean"),
        (
            F.var_pop(value_col) * F.count(value_col) * _varies(value_col).cast("int")
        ).alias("squares"),
    )


def _varies(value_col: str) -> Column:
    return F.min(value_col) < F.max(value_col)


def _stable_mean(value_col: str, mean: Column) -> Column:
    """Return ``mean``, or the exact value if all are equal, to avoid floating-point error."""
    return F.when(_varies(value_col), mean).otherwise(F.min(value_col))


def one_way_anova(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Run a one-way analysis of variance (ANOVA) of ``value_col`` across the groups.

    Returns one row with ``value_count``, ``group_count``, ``ss_between``, ``ss_within``,
    ``explained_share`` and ``f_statistic``. The last two are null on division by zero.
    """
    groups = checkpoint_df(
        _group_moments(df.filter(all_not_null(value_col)), keys, value_col)
    )
    count = F.col("value_count")
    mean = F.col("group_mean")
    weighted_mean = F.sum(count * mean) / F.sum(count)
    overall_mean = groups.agg(_stable_mean("group_mean", weighted_mean)).scalar()
    sums = groups.withColumn("_offset", mean - overall_mean).agg(
        F.zeroifnull(F.sum(count)).alias("value_count"),
        F.count("*").alias("group_count"),
        F.zeroifnull(F.sum(count * F.pow("_offset", 2))).alias("ss_between"),
        F.zeroifnull(F.sum("squares")).alias("ss_within"),
    )
    ss_between = F.col("ss_between")
    ss_within = F.col("ss_within")
    k = F.col("group_count")
    return sums.select(
        "*",
        F.try_divide(ss_between, ss_between + ss_within).alias("explained_share"),
        F.try_divide(
            F.try_divide(ss_between, k - 1), F.try_divide(ss_within, count - k)
        ).alias("f_statistic"),
    )


def group_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: float = 3.0
) -> DataFrame:
    """Return rows whose absolute ``z_score`` relative to their ``group_mean`` exceeds ``limit``."""
    stddev = F.sqrt(F.col("squares") / (F.col("value_count") - 1))
    groups = (
        _group_moments(df, keys, value_col)
        .filter(F.col("squares") > 0)
        .select(*keys, "group_mean", stddev.alias("_deviation"))
    )
    return (
        Lookup(groups, keys)
        .attach(df)
        .withColumn(
            "z_score", (F.col(value_col) - F.col("group_mean")) / F.col("_deviation")
        )
        .filter(F.abs("z_score") > limit)
        .drop("_deviation")
    )
