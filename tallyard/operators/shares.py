"""Conversion of proportions to counts, and data preparation for bar charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.ordering import with_global_row_number


def apportion(df: DataFrame, total: str, shares: Sequence[str]) -> DataFrame:
    """Multiply each share column by ``total``. Nulls propagate, and shares are not normalised."""
    return df.withColumns({share: F.col(total) * F.col(share) for share in shares})


def column_totals(df: DataFrame, series: Mapping[str, str]) -> DataFrame:
    """Sum each ``{series name: column}`` into a row of ``series``, ``bar_position``, ``value``."""
    bars = (
        F.struct(
            F.lit(name).alias("series"),
            F.lit(position).alias("bar_position"),
            F.sum(column).alias("value"),
        )
        for position, (name, column) in enumerate(series.items(), 1)
    )
    return df.agg(F.array(*bars).alias("bars")).select(F.inline("bars"))


def bar_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """Return ``bar_position``, ``row_count`` and the sum of ``value`` for each label.

    Positions follow ascending label order, nulls last.
    """
    bars = df.groupBy(label).agg(
        F.count("*").alias("row_count"), F.sum(value).alias("value")
    )
    return with_global_row_number(
        bars, [F.asc_nulls_last(label)], "bar_position"
    ).select(label, F.col("bar_position").cast("int"), "row_count", "value")


def stacked_series(df: DataFrame, label: str, series: Mapping[str, str]) -> DataFrame:
    """Unpivot ``{series name: column}`` into one row per stacked bar segment, bottom to top.

    Returns ``series``, ``value``, ``lower_edge`` and ``upper_edge``. Null values have zero height.
    """
    segments, lower = [], F.lit(0.0)
    for name, column in series.items():
        upper = lower + F.coalesce(column, F.lit(0.0))
        segments.append(
            F.struct(
                F.lit(name).alias("series"),
                F.col(column).alias("value"),
                lower.alias("lower_edge"),
                upper.alias("upper_edge"),
            )
        )
        lower = upper
    return df.select(label, F.inline(F.array(*segments)))
