"""Spatial proximity operators: radius search and clustering of adjacent grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.geo import (
    AXES,
    chord_length,
    is_valid_coordinate,
    km_to_chord,
    unit_vector,
)
from tallyard.operators.components import connected_components
from tallyard.operators.skew import Lookup
from tallyard.workspace import checkpoint_df

CUBE_COLUMNS = [f"_cube_{axis}" for axis in AXES]

# Pad the search radius so that floating-point error cannot assign a site to too few cubes.
_MARGIN = 1e-12

# These offsets and their negations cover all eight adjacent cells.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_grid_cube(df: DataFrame, point: str, radius: float) -> DataFrame:
    """Add ``CUBE_COLUMNS``, a unit vector's index in a grid of cubes one search diameter wide."""
    indices = (_cube_index(F.col(point)[axis], radius) for axis in AXES)
    return df.withColumns(dict(zip(CUBE_COLUMNS, indices)))


def explode_neighbour_cubes(df: DataFrame, point: str, radius: float) -> DataFrame:
    """Explode each row into one per grid cube its search radius may overlap, typically eight."""
    padded_radius = radius + _MARGIN
    for axis, name in zip(AXES, CUBE_COLUMNS):
        bounds = (
            _cube_index(F.col(point)[axis] + offset, radius)
            for offset in (-padded_radius, padded_radius)
        )
        df = df.withColumn(name, F.explode(F.sequence(*bounds)))
    return df


def _cube_index(coordinate: Column, radius: float) -> Column:
    return F.floor(coordinate / (2 * (radius + _MARGIN)))


def sum_within_radius(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    point_latlng: tuple[str, str],
    site_latlng: tuple[str, str],
    radius_km: float,
    values: Sequence[str] = (),
) -> DataFrame:
    """Return ``site_count`` and the sums of ``values`` within ``radius_km`` of each valid point.

    Uses a grid index of cubes one search diameter wide. Each site is replicated to the eight cubes
    its radius may overlap, and each point is joined on its own cube only. Sites with identical
    coordinates are pre-aggregated.
    """
    if radius_km < 0:
        raise ValueError("the radius cannot be negative")
    radius = km_to_chord(radius_km)
    site_totals = (
        sites.filter(is_valid_coordinate(*site_latlng))
        .groupBy(*site_latlng)
        .agg(
            F.count("*").alias("site_count"),
            *(F.sum(name).alias(name) for name in values),
        )
        .select(unit_vector(*site_latlng).alias("_site"), "site_count", *values)
    )
    valid_points = points.filter(is_valid_coordinate(*point_latlng)).select(
        point_id, unit_vector(*point_latlng).alias("_point")
    )
    site_totals = explode_neighbour_cubes(site_totals, "_site", radius)
    valid_points = with_grid_cube(valid_points, "_point", radius)

    within_radius = chord_length("_site", "_point") <= radius
    agg_exprs = (
        F.zeroifnull(F.sum(F.when(within_radius, F.col(name)))).alias(name)
        for name in ("site_count", *values)
    )
    return (
        Lookup(site_totals, CUBE_COLUMNS)
        .attach(valid_points, "left")
        .groupBy(point_id)
        .agg(*agg_exprs)
    )


def contiguous_zones(
    points: DataFrame, point_id: str, latlng: tuple[str, str], cells_per_degree: int
) -> DataFrame:
    """Return ``zone_id``, ``zone_points`` and ``zone_cells`` per point with valid coordinates.

    A zone is a connected component of occupied grid cells that share an edge or a corner,
    identified by its lowest ``point_id``. The graph has one node per cell, regardless of how many
    points the cell contains.
    """
    cell_keys = ["_row", "_column"]
    point_cells = points.filter(is_valid_coordinate(*latlng)).select(
        point_id,
        F.floor(F.col(latlng[0]) * cells_per_degree).alias("_row"),
        F.floor(F.col(latlng[1]) * cells_per_degree).alias("_column"),
    )
    cells = checkpoint_df(
        point_cells.groupBy(*cell_keys).agg(
            F.min(point_id).alias("node"), F.count("*").alias("points")
        )
    )
    neighbours = (
        F.struct(
            (F.col("_row") + row_offset).alias("_row"),
            (F.col("_column") + col_offset).alias("_column"),
        )
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = cells.select(
        F.col("node").alias("src"), F.inline(F.array(*neighbours))
    ).join(cells.select(F.col("node").alias("dst"), *cell_keys), cell_keys)
    cell_components = checkpoint_df(
        cells.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    zones = cell_components.groupBy("component").agg(
        F.min("node").alias("zone_id"),
        F.sum("points").alias("zone_points"),
        F.count("*").alias("zone_cells"),
    )
    cell_zones = (
        Lookup(zones, ["component"])
        .attach(cell_components)
        .drop("component", "node", "points")
    )
    return Lookup(cell_zones, cell_keys).attach(point_cells).drop(*cell_keys)
