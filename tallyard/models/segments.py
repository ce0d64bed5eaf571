"""Card segmentation by k-means clustering on each card's distribution of purchase categories."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import all_not_null
from tallyard.models.categories import (
    build_category_index,
    sparse_entry,
    with_sparse_features,
)
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.workspace import checkpoint_df

_MAX_FIT_ATTEMPTS = 20


def segment_by_category_share(
    df: DataFrame, key: str, category: str, k: int, seed: int
) -> DataFrame:
    """Return the ``row_count`` and a ``segment`` from 0 to ``k`` - 1 for each ``key``.

    Keys are clustered on the fraction of their rows in each category, regardless of row count.
    Identical distributions share a segment, and all ``k`` segments are used if there are at least
    ``k`` distinct distributions.
    """
    counts = checkpoint_df(
        df.filter(all_not_null(key, category)).groupBy(key, category).count()
    )
    category_index, num_categories = build_category_index(counts, category)
    category_counts = F.array_sort(F.collect_list(F.struct("place", "count")))
    shares = F.transform(
        "tallies", lambda x: sparse_entry(x["place"], x["count"] / F.col("row_count"))
    )
    profiles = (
        category_index.attach(counts)
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), category_counts.alias("tallies"))
        .select(key, "row_count", shares.alias("mix"))
    )
    profiles = with_sparse_features(profiles, F.col("mix"), num_categories)
    training_df = checkpoint_df(profiles.groupBy("features").count())
    num_segments = min(k, training_df.count())
    if num_segments < 2:
        return profiles.select(key, "row_count", F.lit(0).alias("segment"))
    return (
        _fit_kmeans(training_df, num_segments, seed)
        .transform(profiles)
        .select(key, "row_count", "segment")
    )


def _fit_kmeans(training_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initMode="random" if attempt else "k-means||",
            maxIter=100,
            tol=1e-3,
            weightCol="count",
            predictionCol="segment",
        ).fit(training_df)
        if min(model.summary.clusterSizes) > 0:
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )


def card_spending_segments(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster cards into ``k`` segments by the share of their payments in each category."""
    segments = segment_by_category_share(
        TRANSACTIONS.read(spark, data_dir), "cc_number", "category", k, seed
    )
    return segments.withColumnRenamed("row_count", "txn_count")
