"""Trend detection based on increases and decreases between consecutive values.

A segment of consecutive rows is summarised by its counts and its first and last values. These
summaries are mergeable, so a long series can be split across tasks or partially recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.functions.numbers import trend_direction
from tallyard.operators.ordering import BLOCK_COLUMN, GroupRangePartitioner


def trend_counts(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Count ``rising``, ``falling`` and ``flat`` pairs per key, with ``row_count`` and ``verdict``.

    Pairs are consecutive rows sorted by ``order``, skipping rows where ``value`` is null.
    """
    return with_trend_verdict(summarise_segments(df, key, order, value))


def summarise_segments(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return ``row_count``, ``rising``, ``falling``, ``first_value`` and ``last_value`` per key.

    ``last_place`` is the maximum of ``order[0]``. Rows are shuffled once, with hot keys split
    into blocks.
    """
    non_null_rows = df.filter(all_not_null(value)).select(*key, *order, value)
    block_window = Window.partitionBy(*key, BLOCK_COLUMN).orderBy(*order)
    current, previous = F.col(value), F.col("_before")
    block_summaries = (
        GroupRangePartitioner(non_null_rows, key, order)
        .apply(non_null_rows)
        .withColumns(
            {
                "_before": F.lag(value).over(block_window),
                "_after": F.lead(value).over(block_window),
            }
        )
        .groupBy(*key, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(current > previous).alias("rising"),
            F.count_if(current < previous).alias("falling"),
            F.max(F.when(previous.isNull(), current)).alias("first_value"),
            F.max(F.when(F.isnull("_after"), current)).alias("last_value"),
            F.max(order[0]).alias("last_place"),
        )
    )
    return merge_segment_summaries(block_summaries, key, BLOCK_COLUMN)


def merge_segment_summaries(
    summaries: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Merge each key's summaries by ``order``, counting the pairs that span segment boundaries."""
    first = F.col("first_value")
    previous_last = F.col("_before")
    return (
        summaries.withColumn(
            "_before", F.lag("last_value").over(Window.partitionBy(*key).orderBy(order))
        )
        .groupBy(*key)
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("rising") + F.count_if(first > previous_last)).alias("rising"),
            (F.sum("falling") + F.count_if(first < previous_last)).alias("falling"),
            F.min_by("first_value", order).alias("first_value"),
            F.max_by("last_value", order).alias("last_value"),
            F.max("last_place").alias("last_place"),
        )
    )


def with_trend_verdict(summaries: DataFrame) -> DataFrame:
    """Finalise summaries with the ``flat`` count and a ``verdict``: 'rising', 'falling' or 'tie'."""
    return summaries.drop("first_value", "last_value", "last_place").withColumns(
        {
            "flat": F.col("row_count") - 1 - F.col("rising") - F.col("falling"),
            "verdict": trend_direction("rising", "falling", level="tie"),
        }
    )
