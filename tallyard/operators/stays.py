"""Collapse consecutive observations with the same value into periods (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.ordering import BLOCK_COLUMN, GroupRangePartitioner
from tallyard.workspace import stage_to_parquet


def collapse_consecutive_values(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``value`` within each key.

    Each row has the run's ``first`` row as a struct, its 1-based ``stay_number``, its ``row_count``
    and ``until``: the next run's first ``order[0]``, or null. Hot keys are split into blocks, and
    runs that cross a block boundary are merged afterwards.

    ``key``, ``order`` and ``value`` must be non-null.
    """
    block_keys = [*key, BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    runs = stage_to_parquet(
        GroupRangePartitioner(df, key, order)
        .apply(df.withColumn("_value", value))
        .withColumn(
            "_opens", ~F.col("_value").eqNullSafe(F.lag("_value").over(block_window))
        )
        .withColumn("_run", F.count_if("_opens").over(block_window))
        .groupBy(*block_keys, "_run", "_value")
        .agg(
            F.max_by(F.struct(*df.columns), "_opens").alias("first"),
            F.count("*").alias("_rows"),
        )
    )

    group_window = Window.partitionBy(*key).orderBy(BLOCK_COLUMN)
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(group_window)).cast("int")
    )
    offsets = (
        runs.groupBy(*block_keys)
        .agg(
            F.count("*").alias("_runs"),
            F.min_by("_value", "_run").alias("_opening"),
            F.max_by("_value", "_run").alias("_closing"),
        )
        .withColumn("_new_runs", F.col("_runs") - continues_run)
        .select(
            *block_keys,
            (F.sum("_new_runs").over(group_window) - F.col("_runs")).alias("_offset")
        )
    )
    merged_runs = (
        runs.join(offsets, block_keys)
        .groupBy(*key, (F.col("_offset") + F.col("_run")).alias("stay_number"))
        .agg(
            F.min_by("first", BLOCK_COLUMN).alias("first"),
            F.sum("_rows").alias("row_count"),
        )
    )
    previous_number = (F.col("stay_number") - 1).alias("stay_number")
    run_ends = merged_runs.select(
        *key, previous_number, F.col("first")[order[0]].alias("until")
    )
    return merged_runs.join(run_ends, [*key, "stay_number"], "left")
