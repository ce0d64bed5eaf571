"""Deduplication of records that share a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Tasks drop older rows before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming each key's rows are identical. Cheaper than ``distinct``."""
    return latest_per_key(df, [key], [key])
