"""Roadwork report analyses. Duplicate reports under different ids count separately unless noted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import duration_days, non_negative_duration_days
from tallyard.functions.geo import (
    chord_length,
    chord_to_km,
    is_valid_coordinate,
    unit_vector,
)
from tallyard.functions.numbers import miles_to_km, total_km
from tallyard.operators.clashes import count_overlaps
from tallyard.operators.columns import cast_columns, empty_strings_to_null
from tallyard.operators.joins import join_with_suffix, find_unmatched_rows
from tallyard.operators.nearest import with_nearest_site
from tallyard.operators.proximity import contiguous_zones, sum_within_radius
from tallyard.operators.ranking import top_k_per_group
from tallyard.operators.repeats import find_duplicate_records
from tallyard.operators.sampling import stratified_sample
from tallyard.operators.temporal import count_open_per_day, filter_within_year
from tallyard.sources.datasets import CITIES, ROADWORKS

REVIEW_YEAR = 2020
WORK_LATLNG_COLUMNS = ("start_lat", "start_lng")
CITY_LATLNG_COLUMNS = ("lat", "lng")
CITY_JOIN_KEYS = {"state": "state_id", "city": "city"}

# Length check tolerances: the maximum road-to-straight-line ratio, and the endpoint position error.
_MAX_DETOUR_RATIO = 10
_POSITION_ERROR_KM = 0.5


def filter_works_by_year(works: DataFrame, year: int) -> DataFrame:
    """Return the roadworks that both start and end in ``year``."""
    return filter_within_year(works, "start_time", "end_time", year)


def with_distance_and_duration(works: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``period_days``."""
    return works.withColumns(
        {
            "distance_km": miles_to_km("distance_mi"),
            "period_days": duration_days("start_time", "end_time"),
        }
    )


def with_nearest_city(works: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``city_id`` nearest to each roadwork's start point and its ``city_distance_km``."""
    return with_nearest_site(
        works,
        cities,
        "city_id",
        WORK_LATLNG_COLUMNS,
        CITY_LATLNG_COLUMNS,
        "city_distance_km",
    )


def find_duplicate_reports(works: DataFrame) -> DataFrame:
    """Return ``(work_id, first_work_id, report_count)`` for each duplicate of a lower-id report.

    Empty strings are treated as null. Reports that are null apart from their id are ignored.
    """
    # Adding 0.0 normalises -0.0 to 0.0, so that the two match.
    compare_cols = [
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in works.drop("work_id").dtypes
    ]
    has_any_value = F.greatest(*(column.isNotNull() for column in compare_cols))
    duplicates = find_duplicate_records(
        empty_strings_to_null(works).filter(has_any_value), "work_id", compare_cols
    )
    return duplicates.toDF("work_id", "first_work_id", "report_count")


def repeated_roadwork_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roadwork reports duplicated under a new id, which are double-counted in totals."""
    return find_duplicate_reports(ROADWORKS.read(spark, data_dir))


def roadwork_km_and_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roadwork's length in kilometres and duration in days."""
    works = with_distance_and_duration(ROADWORKS.read(spark, data_dir))
    return works.select("work_id", "distance_mi", "distance_km", "period_days")


def roadwork_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate coordinates and lengths to integer degrees and miles, for coarse grouping."""
    numeric_cols = ["start_lat", "start_lng", "end_lat", "end_lng", "distance_mi"]
    works = ROADWORKS.read(spark, data_dir).select("work_id", *numeric_cols)
    return cast_columns(works, dict.fromkeys(numeric_cols, "int"))


def roadwork_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reported length against the straight-line distance between its endpoints.

    Kilometre totals assume lengths are in miles, so one given in feet outweighs thousands of valid
    ones. The ``verdict`` is 'unmeasured' for a null or negative length, 'unlocated' without two
    valid endpoints, 'too_short' or 'too_long' beyond a wide tolerance for bends, else 'plausible'.
    """
    endpoints = unit_vector(*WORK_LATLNG_COLUMNS), unit_vector("end_lat", "end_lng")
    reported_km = F.col("distance_km")
    straight_km = F.col("straight_km")
    verdict = (
        F.when(F.isnull("distance_mi") | (F.col("distance_mi") < 0), "unmeasured")
        .when(straight_km.isNull(), "unlocated")
        .when(reported_km < straight_km / 2 - _POSITION_ERROR_KM, "too_short")
        .when(
            reported_km > straight_km * _MAX_DETOUR_RATIO + _POSITION_ERROR_KM,
            "too_long",
        )
        .otherwise("plausible")
    )
    return (
        with_distance_and_duration(ROADWORKS.read(spark, data_dir))
        .withColumn("straight_km", chord_to_km(chord_length(*endpoints)))
        .select("work_id", reported_km, straight_km, verdict.alias("verdict"))
    )


def roadwork_state_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate roadwork count, duration and length by state and start year."""
    days = non_negative_duration_days("start_time", "end_time")
    return (
        ROADWORKS.read(spark, data_dir)
        .groupBy("state", F.year("start_time").alias("start_year"))
        .agg(
            F.count("*").alias("work_count"),
            F.count(days).alias("timed_count"),
            F.avg(days).alias("mean_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            total_km("distance_mi").alias("total_km"),
        )
    )


def longest_roadworks_by_state(
    spark: SparkSession, data_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """List each state's top three roadworks in ``year`` by duration, breaking ties by lowest id."""
    works = with_distance_and_duration(
        filter_works_by_year(ROADWORKS.read(spark, data_dir), year)
    )
    longest_works = top_k_per_group(
        works, ["state"], "period_days", tiebreak=["work_id"], out="days_rank"
    )
    return longest_works.select(
        "state", "days_rank", "work_id", "city", "period_days", "distance_km"
    )


def open_roadworks_per_day(
    spark: SparkSession, data_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Count the open, started and ended roadworks per state for each day of ``year``."""
    daily_counts = count_open_per_day(
        ROADWORKS.read(spark, data_dir), ["state"], "start_time", "end_time", year
    )
    return daily_counts.withColumnRenamed("day", "work_date")


def roadwork_state_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample stratified by state, to test an analysis before a full run."""
    works = ROADWORKS.read(spark, data_dir).select(
        "work_id", "state", "city", "start_time"
    )
    sample = stratified_sample(works, ["state"], "work_id", fraction, seed)
    return sample.withColumnRenamed("group_size", "state_works")


def roadwork_unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported places that have no match in the cities table, each with a ``reason``.

    The reason is 'missing' if state or city is null, 'spelling' if the place matches after
    trimming and lowercasing, and otherwise 'unlisted'.
    """
    cities = CITIES.read(spark, data_dir)
    places = (
        ROADWORKS.read(spark, data_dir)
        .groupBy("state", "city")
        .agg(F.count("*").alias("work_count"), F.min("work_id").alias("first_work_id"))
    )

    def normalise_join_keys(state_col: str) -> list[Column]:
        return [
            F.lower(F.trim(state_col)).alias("folded_state"),
            F.lower(F.trim("city")).alias("folded_city"),
        ]

    city_lookup = cities.select(
        *normalise_join_keys("state_id"), F.lit(True).alias("known")
    ).distinct()
    reason = (
        F.when(F.col("state").isNull() | F.col("city").isNull(), "missing")
        .when(F.col("known"), "spelling")
        .otherwise("unlisted")
    )
    return (
        find_unmatched_rows(places, cities, CITY_JOIN_KEYS)
        .select("*", *normalise_join_keys("state"))
        .join(city_lookup, ["folded_state", "folded_city"], "left")
        .select(*places.columns, reason.alias("reason"))
    )


def roadwork_city_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roadworks per state whose city is the nearest one, another listed one, or unlisted."""
    cities = CITIES.read(spark, data_dir)
    works = ROADWORKS.read(spark, data_dir).filter(
        is_valid_coordinate(*WORK_LATLNG_COLUMNS)
    )
    report_counts = (
        with_nearest_city(works, cities).groupBy("state", "city", "city_id").count()
    )
    city_lookup = cities.select(F.col("state_id").alias("state"), "city", "city_id")
    is_nearest = F.col("is_nearest").isNotNull()
    is_listed = F.col("is_listed").isNotNull()

    def count_works_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        report_counts.join(
            city_lookup.withColumn("is_nearest", F.lit(True)),
            city_lookup.columns,
            "left",
        )
        .join(
            city_lookup.select(
                "state", "city", F.lit(True).alias("is_listed")
            ).distinct(),
            ["state", "city"],
            "left",
        )
        .groupBy("state")
        .agg(
            F.sum("count").alias("work_count"),
            count_works_if(is_nearest).alias("named_nearest"),
            count_works_if(is_listed & ~is_nearest).alias("named_other"),
            count_works_if(~is_listed).alias("named_unlisted"),
        )
    )


def city_roadwork_burden(
    spark: SparkSession, data_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Aggregate the roadworks in ``year`` by nearest city, with a rate per 1,000 residents."""
    cities = CITIES.read(spark, data_dir)
    works = filter_works_by_year(ROADWORKS.read(spark, data_dir), year).filter(
        "end_time >= start_time"
    )
    totals = (
        with_nearest_city(works, cities)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("work_count"),
            F.sum(duration_days("start_time", "end_time")).alias("total_days"),
            total_km("distance_mi").alias("total_km"),
        )
    )
    metric_cols = ["work_count", "total_days", "total_km"]
    works_per_1000 = F.when(
        F.col("population") > 0, F.col("work_count") * 1000 / F.col("population")
    )
    return (
        join_with_suffix(cities, totals, {"city_id": "city_id"}, "left")
        .fillna(0, metric_cols)
        .select(
            "city_id",
            "city",
            "state_id",
            *metric_cols,
            works_per_1000.alias("works_per_1000")
        )
    )


def residents_near_roadworks(
    spark: SparkSession, data_dir: str, year: int = REVIEW_YEAR, radius_km: float = 25.0
) -> DataFrame:
    """For each roadwork in ``year``, count cities and residents within ``radius_km`` of its start."""
    works = filter_works_by_year(ROADWORKS.read(spark, data_dir), year)
    cities = CITIES.read(spark, data_dir)
    nearby_totals = sum_within_radius(
        works,
        cities,
        "work_id",
        WORK_LATLNG_COLUMNS,
        CITY_LATLNG_COLUMNS,
        radius_km,
        ["population"],
    )
    return nearby_totals.withColumnsRenamed(
        {"site_count": "city_count", "population": "residents"}
    )


def roadwork_zones(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 32
) -> DataFrame:
    """Cluster roadworks whose start points are in adjacent grid cells into contiguous zones."""
    works = ROADWORKS.read(spark, data_dir)
    zones = contiguous_zones(works, "work_id", WORK_LATLNG_COLUMNS, cells_per_degree)
    return zones.withColumnRenamed("zone_points", "zone_works")


def roadwork_clashes(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """For each roadwork, count the others within ``radius_km`` that overlap it in time.

    Such roadworks disrupt the same traffic and could have been planned together. Reports are
    deduplicated, keeping the lowest id, so that a roadwork cannot clash with its own duplicate.
    Rows with a null or reversed interval or an invalid start point, including (0, 0), are excluded.
    """
    works = empty_strings_to_null(ROADWORKS.read(spark, data_dir))
    deduplicated_works = (
        works.filter((F.col("start_lat") != 0) | (F.col("start_lng") != 0))
        .withColumn("description", F.unhex(F.sha2("description", 256)))
        .groupBy(*works.drop("work_id").columns)
        .agg(F.min("work_id").alias("work_id"))
    )
    return count_overlaps(
        deduplicated_works,
        "work_id",
        WORK_LATLNG_COLUMNS,
        ("start_time", "end_time"),
        radius_km,
    )
