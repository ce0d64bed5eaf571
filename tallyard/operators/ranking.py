"""Ranking and top-k operators."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, all_not_null
from tallyard.operators.aggregates import group_counts
from tallyard.operators.ordering import with_global_row_number
from tallyard.operators.skew import Lookup

# Merge sketches in two stages so that no single task receives all of them.
_MERGE_BRANCHES = 1024


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    k: int = 3,
    tiebreak: Sequence[ColumnOrName] = (),
    out: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group by descending ``order``, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its
    local top ``k`` per group before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc(order), *tiebreak)
    return df.withColumn(out, F.row_number().over(rank_window)).filter(F.col(out) <= k)


def top_k_candidates(
    df: DataFrame, by: Sequence[str], order: str, k: int = 3
) -> DataFrame:
    """Prune most rows that cannot be in their group's top ``k``, to reduce the cost of sorting.

    Values are hashed into buckets. At least ``k`` rows are at or above the ``k``-th largest bucket
    maximum, so rows below it can be dropped. The extra scan pays off for a few large groups.
    """
    bucket = F.pmod(F.hash(order), F.lit(8 * k))
    maxima = df.groupBy(*by, bucket).agg(F.max(order).alias("_bar"))
    thresholds = (
        top_k_per_group(maxima, by, "_bar", k)
        .filter(F.col("rank") == k)
        .select(*by, "_bar")
    )
    meets_threshold = F.col("_bar").isNull() | (F.col(order) >= F.col("_bar"))
    return (
        Lookup(thresholds, by).attach(df, "left").filter(meets_threshold).drop("_bar")
    )


def rank_by_count(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool = False,
    limit: int | None = None,
    out: str = "row_count",
) -> DataFrame:
    """Rank groups by row count as ``list_position``, breaking ties by group key, nulls last."""
    order = [F.asc(out) if ascending else F.desc(out), *map(F.asc_nulls_last, by)]
    return _rank_and_limit(group_counts(df, by, out), order, limit)


def longest_values(
    df: DataFrame,
    col: str,
    limit: int | None = None,
    tiebreak: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add ``<col>_length`` in code points and a ``list_position``, longest first and nulls last."""
    length_col = f"{col}_length"
    return _rank_and_limit(
        df.withColumn(length_col, F.length(col)), [F.desc(length_col), *tiebreak], limit
    )


def _rank_and_limit(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    return with_global_row_number(
        df if limit is None else df.orderBy(*order).limit(limit), order
    )


def first_last(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first and last rows by ``order``, labelled in ``edge``, without sorting."""
    row = F.struct(*order, *(name for name in df.columns if name not in order))
    return (
        df.agg(F.min(row).alias("first"), F.max(row).alias("last"))
        .unpivot([], ["first", "last"], "edge", "_row")
        .filter(F.col("_row").isNotNull())
        .select("edge", *(F.col("_row")[name].alias(name) for name in df.columns))
    )


def frequent_values(df: DataFrame, col: str, support: float) -> DataFrame:
    """Find the frequent non-null values of ``col`` using one fixed-size sketch per task.

    Returns every value with a relative frequency of at least ``support``, and none below half of
    that. The error in ``approx_count`` is at most ``support * total_count / 4``.
    """
    # The sketch's count error is at most 3.5 n / slots, and it tracks 0.75 items per slot.
    max_items_tracked = F.lit(math.ceil(0.75 * 3.5 / (support / 4)))
    sketch = F.call_function("approx_top_k_accumulate", F.col(col), max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / support))
    )
    return (
        df.filter(all_not_null(col))
        .withColumn("_branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("_branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_count"))
        .select(F.inline(top_items).alias(col, "approx_count"), "total_count")
        .filter(F.col("approx_count") >= F.col("total_count") * (0.75 * support))
    )
