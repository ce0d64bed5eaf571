"""Test spatiotemporal overlap counts against a brute-force pairwise comparison."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.functions.geo import EARTH_RADIUS_KM
from tallyard.operators.clashes import count_overlaps
from tallyard.sources.files import literal_table

SCHEMA = (
    "span_id bigint, lat double, lng double, opens timestamp_ntz, closes timestamp_ntz"
)
# Daylight saving time starts on this date in the test session's time zone.
FIRST_DAY = datetime(2020, 3, 8)


def run_count_clashes(spans_df, radius_km=1.0, **options):
    columns = "span_id", ("lat", "lng"), ("opens", "closes")
    return count_overlaps(spans_df, *columns, radius_km, **options)


def generate_clustered_spans(seed, count=150):
    """Return span IDs, coordinates, start hours and end hours.

    Spans form three clusters: at a single location, in a town, and across the antimeridian.
    """
    rng = np.random.default_rng(seed)
    antimeridian = rng.normal((-17, 0), 0.004, (count, 2))
    antimeridian[:, 1] -= 180 * np.sign(antimeridian[:, 1])
    town = rng.normal((52.2, 21.0), 0.005, (count, 2))
    coords = np.vstack([np.full((count, 2), (52.2, 21.0)), town, antimeridian])
    starts = rng.integers(0, 6, len(coords))
    ends = starts + rng.choice([0, 1, 99], len(coords))
    return rng.permutation(len(coords)) - 50, coords, starts, ends


def brute_force_clashes(ids, coords, starts, ends, radius_km):
    lat, lng = np.radians(coords).T
    lng_term = (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lng[:, None] - lng) / 2) ** 2
    )
    km = (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lng_term))
    )
    overlaps = (km <= radius_km) & (starts[:, None] <= ends) & (starts <= ends[:, None])
    np.fill_diagonal(overlaps, False)
    return sorted(
        (span_id, row.sum(), min(ids[row], default=None))
        for span_id, row in zip(ids, overlaps)
    )


def assert_matches_brute_force(spark, spans, radius_km, leaf_size):
    rows = [
        (span_id, *latlng, *(FIRST_DAY + timedelta(hours=hour) for hour in hours))
        for span_id, latlng, *hours in zip(*(column.tolist() for column in spans))
    ]
    result_df = run_count_clashes(
        literal_table(spark, rows, SCHEMA), radius_km, leaf_size=leaf_size
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clashes(
        *spans, radius_km
    )


@pytest.mark.parametrize(
    ("radius_km", "leaf_size"), [(1.0, 6), (0.0, 40), (30_000.0, 1000)]
)
def test_overlap_counts_match_brute_force(spark, radius_km, leaf_size):
    assert_matches_brute_force(spark, generate_clustered_spans(1), radius_km, leaf_size)


def test_overlap_counts_without_broadcast_joins(spark, as_if_large):
    assert_matches_brute_force(spark, generate_clustered_spans(2), 1.0, 80)


def test_counts_colocated_spans_without_pairwise_comparison(spark):
    count = 100_000
    day = F.lit(FIRST_DAY.date()).cast("timestamp_ntz")
    spans_df = spark.range(count).select("id", F.lit(52.2), F.lit(21.0), day, day)
    result_df = run_count_clashes(
        spans_df.toDF("span_id", "lat", "lng", "opens", "closes")
    )
    summary = result_df.groupBy("clash_count", "first_clash_id").count().collect()
    assert sorted(map(tuple, summary)) == [(count - 1, 0, count - 1), (count - 1, 1, 1)]


def test_drops_invalid_spans(spark):
    later = FIRST_DAY + timedelta(microseconds=1)
    rows = [
        (1, 10.0, 10.0, FIRST_DAY, FIRST_DAY),
        (2, 10.0, 10.0, later, later),
        (3, 10.0, 10.0, later, FIRST_DAY),
        (4, 10.0, 10.0, FIRST_DAY, None),
        (5, None, 10.0, FIRST_DAY, later),
        (6, 10.0, 370.0, FIRST_DAY, later),
    ]
    actual = run_count_clashes(literal_table(spark, rows, SCHEMA)).collect()
    assert sorted(map(tuple, actual)) == [(1, 0, None), (2, 0, None)]
