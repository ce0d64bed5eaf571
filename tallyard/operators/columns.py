"""Row-wise transformations that add or replace columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyard.functions.columns import empty_to_null
from tallyard.functions.numbers import percent_text


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast ``{column: type}``. Integer casts truncate, and values that fail to cast become null."""
    return df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def format_percent(df: DataFrame, cols: Sequence[str], decimals: int = 2) -> DataFrame:
    """Replace each fraction column in ``cols`` with a percentage string named ``<column>_pct``."""
    percentages = {f"{name}_pct": percent_text(name, decimals) for name in cols}
    return df.withColumns(percentages).drop(*cols)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: empty_to_null(name) for name in string_cols})


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent the optimiser from inlining its expression downstream.

    Spark inlines a regular column's expression into filters and aggregates, once per reference.
    It does not inline through a generator, so exploding a single-element array acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
