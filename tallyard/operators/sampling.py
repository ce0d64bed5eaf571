"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.skew import Lookup

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, by: Sequence[str], row_id: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` rows from each group of ``n``, adding ``group_size``.

    Selects the rows with the lowest hash of ``seed`` and their unique ``row_id``, so the sample is
    independent of row order. Hashes are split into 4,096 equal-width buckets. Bucket counts show
    which buckets contribute to the sample, and only their rows are shuffled and ranked, per bucket.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must be from 0 to 1")
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), row_id)).withColumn(
        "_band", F.shiftright("_draw", 64 - _BAND_BITS)
    )
    group_window = Window.partitionBy(*by)
    sample_size = F.ceil(F.col("group_size") * F.lit(Decimal(str(fraction)))).cast(
        "long"
    )
    preceding_count = F.sum("_rows").over(group_window.orderBy("_band")) - F.col(
        "_rows"
    )
    bucket_quotas = (
        hashed.groupBy(*by, "_band")
        .agg(F.count("*").alias("_rows"))
        .withColumn("group_size", F.sum("_rows").over(group_window))
        .select(
            *by, "_band", "group_size", (sample_size - preceding_count).alias("_places")
        )
        .filter(F.col("_places") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*by, "_band").orderBy("_draw", row_id)
    )
    return (
        Lookup(bucket_quotas, [*by, "_band"])
        .attach(hashed)
        .withColumn("_place", rank_in_bucket)
        .filter(F.col("_place") <= F.col("_places"))
        .select(*df.columns, "group_size")
    )
