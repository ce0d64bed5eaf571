"""Equi-joins and related reconciliation checks. Strings are always compared exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    suffix: str = "_r",
) -> DataFrame:
    """Join on pairs of ``{left column: right column}``, keeping every column of both sides.

    Right column names that collide with a left name (case-insensitively) get ``suffix``. Null keys
    never match, and duplicate keys on the right produce one row per match.
    """
    left_names = {name.lower() for name in left.columns}
    renames = {
        name: name + suffix for name in right.columns if name.lower() in left_names
    }
    right = right.withColumnsRenamed(renames)
    conditions = [
        F.col(left_key) == F.col(renames.get(right_key, right_key))
        for left_key, right_key in on.items()
    ]
    return left.join(right, conditions, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named ``keys`` with null-safe equality, keeping the left key columns."""
    renames = {key: f"_right_{key}" for key in keys}

    def build_condition(key: str) -> Column:
        left_col = F.col(key)
        right_col = F.col(renames[key])
        # Plain equality gives a cheaper join key, and is equivalent if either side is non-nullable.
        both_nullable = left.schema[key].nullable and right.schema[key].nullable
        return (
            left_col.eqNullSafe(right_col) if both_nullable else left_col == right_col
        )

    conditions = [build_condition(key) for key in keys]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def find_unmatched_rows(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``. Null keys never match."""
    keys = right.select(
        *(F.col(right_key).alias(left_key) for left_key, right_key in on.items())
    ).distinct()
    return left.join(keys, list(on), "left_anti").select(*left.columns)


def reconcile_keys(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    side_labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return keys found in only one table: ``side``, the key under its left name, ``row_count``."""
    keys = list(on)
    left_counts = left.groupBy(*keys).count()
    right_counts = right.groupBy(
        *(F.col(right_key).alias(left_key) for left_key, right_key in on.items())
    ).count()

    def anti_join(side: str, counts: DataFrame, other_counts: DataFrame) -> DataFrame:
        return counts.join(other_counts, keys, "left_anti").select(
            F.lit(side).alias("side"), *keys, F.col("count").alias("row_count")
        )

    return anti_join(side_labels[0], left_counts, right_counts).unionByName(
        anti_join(side_labels[1], right_counts, left_counts)
    )


def validate_against_reference(
    source_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """For each key in ``source_df``, count the rows that match a reference row on ``compare_cols``.

    Returns ``claim_count`` (source rows), ``confirmed_count`` (matched source rows),
    ``entry_count`` (reference rows) and ``complete_entries`` (reference rows with no null in
    ``compare_cols``). Nulls never match. The tables are unioned and aggregated instead of joined,
    so duplicate keys on both sides do not cause fan-out.
    """

    def tag_rows(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(*keys, *compare_cols, F.lit(is_source).alias("_is_claim"))

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    is_complete = all_not_null(*compare_cols)
    return (
        tag_rows(source_df, True)
        .unionByName(tag_rows(reference_df.filter(all_not_null(*keys)), False))
        .groupBy(*keys, *compare_cols)
        .agg(
            F.count_if("_is_claim").alias("_claims"),
            F.count_if(~F.col("_is_claim")).alias("_entries"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("_claims").alias("claim_count"),
            sum_if("_claims", is_complete & (F.col("_entries") > 0)).alias(
                "confirmed_count"
            ),
            F.sum("_entries").alias("entry_count"),
            sum_if("_entries", is_complete).alias("complete_entries"),
        )
        .filter(F.col("claim_count") > 0)
    )
