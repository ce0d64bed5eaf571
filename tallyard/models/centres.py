"""Spherical k-means clustering of geographic points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.geo import (
    AXES,
    is_valid_coordinate,
    latitude,
    longitude,
    unit_vector,
    vector,
)
from tallyard.plans.roadworks import CITY_LATLNG_COLUMNS, WORK_LATLNG_COLUMNS
from tallyard.sources.datasets import CITIES, ROADWORKS
from tallyard.sources.files import literal_table
from tallyard.workspace import cached, checkpoint_df

Vector = tuple[float, float, float]

# Rounding tolerance for dot product differences and for the per-point norm of a vector sum.
_EPSILON = 1e-15


def fit_centroids(
    points_df: DataFrame,
    latlng_cols: tuple[str, str],
    initial_centroids: Sequence[Vector],
    steps: int,
) -> DataFrame:
    """Run ``steps`` iterations of spherical k-means from the unit vectors ``initial_centroids``.

    Return one row per cluster: its 1-based ID (``centre``), final ``lat`` and ``lng``, and the
    ``point_count`` from the last iteration. Points with invalid coordinates are ignored, and ties
    go to the lowest ID. A centroid is unchanged if its cluster is empty or its vectors sum to zero.
    Each iteration is a single aggregation that returns one row per non-empty cluster.
    """
    if steps < 1:
        raise ValueError("at least one step is needed")
    spark = points_df.sparkSession
    centroids = list(initial_centroids)
    if not centroids:
        return literal_table(
            spark, [], "centre int, lat double, lng double, point_count bigint"
        )

    valid_df = points_df.filter(is_valid_coordinate(*latlng_cols))
    vectors_df = valid_df.select(unit_vector(*latlng_cols).alias("point")).select(
        "point.*"
    )
    with cached(vectors_df):
        for _ in range(steps - 1):
            for cluster_id, _count, mean in _compute_cluster_means(
                vectors_df, centroids
            ).collect():
                centroids[cluster_id - 1] = tuple(mean or centroids[cluster_id - 1])
        final_means_df = checkpoint_df(_compute_cluster_means(vectors_df, centroids))

    prev_centroids_df = literal_table(
        spark,
        [(cluster_id, *centroid) for cluster_id, centroid in enumerate(centroids, 1)],
        "centre int, x double, y double, z double",
    )
    final_centroid = F.coalesce("target", F.struct(*AXES))
    return prev_centroids_df.join(final_means_df, "centre", "left").select(
        "centre",
        latitude(final_centroid).alias("lat"),
        longitude(final_centroid).alias("lng"),
        F.zeroifnull("point_count").alias("point_count"),
    )


def _compute_cluster_means(
    vectors_df: DataFrame, centroids: Sequence[Vector]
) -> DataFrame:
    """Return the ``point_count`` and mean direction (``target``) of each non-empty cluster."""
    # A SQL string needs one JVM call, whereas Column operators would need hundreds.
    dot_products_sql = ", ".join(
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D" for x, y, z in centroids
    )
    nearest_centroid_sql = " ".join(
        f"WHEN closeness[{index}] >= best THEN {index + 1}"
        for index in range(len(centroids))
    )
    norm = F.hypot(F.hypot(F.sum("x"), F.sum("y")), F.sum("z"))
    direction = vector(*(F.sum(axis) / norm for axis in AXES))
    return (
        vectors_df.withColumn("closeness", F.expr(f"array({dot_products_sql})"))
        .withColumn("best", F.array_max("closeness") - _EPSILON)
        .groupBy(F.expr(f"CASE {nearest_centroid_sql} END").alias("centre"))
        .agg(
            F.count("*").alias("point_count"),
            F.when(norm > F.count("*") * _EPSILON, direction).alias("target"),
        )
    )


def roadwork_centres(
    spark: SparkSession, data_dir: str, k: int = 10, steps: int = 10
) -> DataFrame:
    """Cluster roadworks into ``k`` regions, with the most populous cities as initial centroids."""
    top_cities_df = (
        CITIES.read(spark, data_dir)
        .filter(is_valid_coordinate(*CITY_LATLNG_COLUMNS))
        .orderBy(F.desc("population"), "city_id")
        .limit(k)
    )
    initial_centroids = [
        tuple(point)
        for (point,) in top_cities_df.select(
            unit_vector(*CITY_LATLNG_COLUMNS)
        ).collect()
    ]
    centroids_df = fit_centroids(
        ROADWORKS.read(spark, data_dir), WORK_LATLNG_COLUMNS, initial_centroids, steps
    )
    return centroids_df.withColumnRenamed("point_count", "work_count")
