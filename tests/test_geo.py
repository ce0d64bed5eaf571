"""Test nearest-site and radius searches against brute-force haversine distances."""

import numpy as np
import pytest

from tallyard.operators.nearest import MAX_TASK_SITES, SiteIndex, with_nearest_site
from tallyard.operators.proximity import sum_within_radius
from tallyard.sources.files import literal_table
from tests.support import haversine_km

LATLNG = ("lat", "lng")
BOUNDARY_COORDINATES = [
    (90, 0),
    (-90, 33),
    (0, 180),
    (0, -180),
    (0, 0),
    (0, 90),
    (0, -90),
    (45, 179.999),
]


def table(spark, id_column, coords):
    rows = [
        (row_id, *latlng) for row_id, latlng in enumerate(np.asarray(coords).tolist())
    ]
    return literal_table(spark, rows, f"{id_column} bigint, lat double, lng double")


def generate_points(seed, count):
    """Generate ``count`` points per region: worldwide, in a town, and across the antimeridian."""
    rng = np.random.default_rng(seed)
    worldwide = rng.uniform((-90, -180), (90, 180), (count, 2))
    town = rng.normal((52.2, 21.0), 0.02, (count, 2))
    antimeridian = rng.normal((-17, 0), 1, (count, 2))
    antimeridian[:, 1] -= 180 * np.sign(antimeridian[:, 1])
    return np.vstack([worldwide, town, antimeridian])


def assert_nearest(spark, points, sites, max_task_sites=MAX_TASK_SITES):
    index = SiteIndex(table(spark, "site", sites), "site", LATLNG, max_task_sites)
    actual = sorted(index.assign(table(spark, "point", points), LATLNG).collect())
    distances = haversine_km(points, sites)
    is_nearest = distances <= distances.min(axis=1, keepdims=True) + 1e-10
    assert [row.site for row in actual] == is_nearest.argmax(axis=1).tolist()
    assert [row.distance_km for row in actual] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


def test_nearest_matches_brute_force_worldwide(spark):
    sites = generate_points(2, 400)
    assert_nearest(
        spark,
        np.vstack([generate_points(1, 1500), sites[::9], BOUNDARY_COORDINATES]),
        sites,
    )


def test_nearest_when_all_sites_are_far_away(spark):
    assert_nearest(spark, generate_points(3, 500), generate_points(4, 300)[300:600])


def test_nearest_when_site_count_exceeds_task_limit(spark, as_if_large):
    assert_nearest(
        spark,
        generate_points(5, 300),
        generate_points(6, 600)[:600],
        max_task_sites=100,
    )


def test_nearest_when_equidistant_sites_cannot_be_pruned(spark):
    ring = [(89.0, lng) for lng in range(175, -180, -5)]
    assert_nearest(
        spark, [(90.0, 0.0), (89.9999, 41.0), (89.5, -72.0), (-30.0, 8.0)], ring
    )


def test_nearest_along_dense_line_of_sites(spark):
    line = [(0.0, step / 2000) for step in range(4000)]
    assert_nearest(
        spark, np.random.default_rng(9).uniform((-80, -1), (80, 3), (200, 2)), line
    )


def test_nearest_breaks_ties_by_lowest_id(spark):
    sites = [(10.0, 21.0), (10.0, 19.0), (10.0, 21.0), (0.0, -180.0), (0.0, 180.0)]
    assert_nearest(
        spark, [(10.0, 20.0), (10.0, 21.0), (1.0, 179.0), (1.0, -179.0)], sites
    )


@pytest.mark.parametrize(
    "site_lat, expected", [(0.0, ["b", None, None]), (91.0, [None] * 3)]
)
def test_preserves_points_when_point_or_site_coordinates_are_invalid(
    spark, site_lat, expected
):
    sites_df = literal_table(
        spark,
        [("a", None, 0.0), ("b", site_lat, 0.0)],
        "code string, lat double, lng double",
    )
    points_df = table(spark, "point", [(1.0, 1.0), (None, 1.0), (1.0, 181.0)])
    result_df = with_nearest_site(points_df, sites_df, "code", LATLNG, LATLNG)
    assert [row.code for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("radius_km", [0, 2, 150, 9000, 30_000])
def test_sum_within_radius_matches_brute_force(spark, radius_km):
    sites = np.vstack([generate_points(7, 100), generate_points(7, 10)])
    points = np.vstack([generate_points(8, 100), sites[:20], BOUNDARY_COORDINATES])
    in_radius = haversine_km(points, sites) <= radius_km

    result_df = sum_within_radius(
        table(spark, "point", points),
        table(spark, "size", sites),
        point_id="point",
        point_latlng=LATLNG,
        site_latlng=LATLNG,
        radius_km=radius_km,
        values=["size"],
    )

    expected = zip(
        range(len(points)), in_radius.sum(axis=1), in_radius @ np.arange(len(sites))
    )
    assert sorted(result_df.collect()) == list(expected)
