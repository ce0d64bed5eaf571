"""Cleaning roadwork exports and matching roadworks to cities by reported name or by distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import empty_to_null, normalize_text, all_not_null
from tallyard.functions.geo import chord_length, is_valid_coordinate, unit_vector
from tallyard.operators.joins import join_with_suffix
from tallyard.operators.skew import Lookup
from tallyard.plans.roadworks import (
    CITY_LATLNG_COLUMNS,
    CITY_JOIN_KEYS,
    REVIEW_YEAR,
    WORK_LATLNG_COLUMNS,
    find_duplicate_reports,
    with_distance_and_duration,
    with_nearest_city,
    filter_works_by_year,
)
from tallyard.sources.datasets import CITIES, ROADWORKS
from tallyard.sources.files import read_export, write_outputs
from tallyard.workspace import new_scratch_path

COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")


def match_named_cities(
    spark: SparkSession, works: str, cities: str, output: str, year: int = REVIEW_YEAR
) -> dict[str, DataFrame]:
    """Join the roadworks of ``year`` to the cities table on reported state and city name.

    Writes ``matched_works``, with one row per matching city. Unmatched roadworks are dropped.
    """
    works_df = read_export(spark, works, ROADWORKS, single_pass=True)
    enriched_df = with_distance_and_duration(filter_works_by_year(works_df, year))
    matched_df = join_with_suffix(
        enriched_df, read_export(spark, cities, CITIES), CITY_JOIN_KEYS
    ).select(
        "work_id",
        "city_id",
        "state",
        "city",
        "start_time",
        "end_time",
        *COORDINATE_COLUMNS,
        "distance_km",
        "period_days",
        F.col("lat").alias("city_lat"),
        F.col("lng").alias("city_lng"),
    )
    return write_outputs(output, {"matched_works": matched_df})


def match_nearest_cities(
    spark: SparkSession, works: str, cities: str, output: str, year: int = REVIEW_YEAR
) -> dict[str, DataFrame]:
    """Match each roadwork of ``year`` to the city nearest its start, ignoring the reported city.

    Writes ``placed_works``: every roadwork with its length in kilometres, duration in days, nearest
    city and distance to that city.
    """
    cities_df = read_export(spark, cities, CITIES)
    works_df = read_export(spark, works, ROADWORKS, single_pass=True)
    matched_df = with_nearest_city(filter_works_by_year(works_df, year), cities_df)
    enriched_df = (
        with_distance_and_duration(matched_df)
        .drop("city")
        .join(cities_df.select("city_id", "city", "state_id"), "city_id", "left")
        .select(
            "work_id",
            "distance_km",
            "period_days",
            "city_id",
            "city",
            "state_id",
            "city_distance_km",
        )
    )
    return write_outputs(output, {"placed_works": enriched_df})


def clean_roadworks(
    spark: SparkSession, works: str, cities: str, output: str
) -> dict[str, DataFrame]:
    """Validate and deduplicate an export, splitting it into ``clean`` and ``quarantine`` rows.

    A quarantined row's ``outcome`` is the first that applies: 'bad_time' (a null time, or an end
    before the start), 'bad_point' (start coordinates invalid or at 0, 0) or 'repeat' (a duplicate).
    A clean row's ``city_id`` is the nearest city with the reported state and name, ignoring case
    and surrounding spaces, or null if there is no match.
    """
    works_df = read_export(spark, works, ROADWORKS)
    has_valid_times = F.col("end_time") >= F.col("start_time")
    has_valid_point = is_valid_coordinate(*WORK_LATLNG_COLUMNS) & (
        (F.col("start_lat") != 0) | (F.col("start_lng") != 0)
    )
    outcome = (
        F.when(~has_valid_times.eqNullSafe(True), "bad_time")
        .when(~has_valid_point.eqNullSafe(True), "bad_point")
        .when(all_not_null("first_work_id"), "repeat")
        .otherwise("clean")
    )
    duplicates = Lookup(
        find_duplicate_reports(works_df), ["work_id"], unique_in_facts=True
    )
    flagged_df = duplicates.attach(works_df, "left").select(
        *works_df.columns, outcome.alias("outcome")
    )
    is_clean = F.col("outcome") == "clean"
    clean_df = _join_nearest_city_by_name(
        flagged_df.filter(is_clean), read_export(spark, cities, CITIES)
    )
    return write_outputs(
        output, {"clean": clean_df, "quarantine": flagged_df.filter(~is_clean)}
    )


def _join_nearest_city_by_name(works: DataFrame, cities: DataFrame) -> DataFrame:
    join_keys = [f"_{column}" for column in CITY_JOIN_KEYS]

    def with_join_keys(df: DataFrame, columns) -> DataFrame:
        return df.withColumns(
            {
                key: normalize_text(empty_to_null(column))
                for key, column in zip(join_keys, columns)
            }
        )

    city_struct = F.struct(unit_vector(*CITY_LATLNG_COLUMNS).alias("point"), "city_id")
    keyed_cities_df = with_join_keys(cities, CITY_JOIN_KEYS.values()).filter(
        all_not_null(*join_keys)
    )
    city_lookup = Lookup(
        keyed_cities_df.groupBy(*join_keys).agg(
            F.collect_list(city_struct).alias("_sites")
        ),
        join_keys,
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = chord_length(candidate["point"], unit_vector(*WORK_LATLNG_COLUMNS))
        return F.struct(
            distance.isNull(), distance, candidate["city_id"].alias("city_id")
        )

    city_id = F.array_min(F.transform("_sites", build_sort_key))["city_id"].alias(
        "city_id"
    )
    return city_lookup.attach(with_join_keys(works, CITY_JOIN_KEYS), "left").select(
        *works.columns, city_id
    )


def roadwork_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``clean_roadworks`` on the tables and return the outcome of every report."""
    input_paths = ROADWORKS.path(data_dir), CITIES.path(data_dir)
    outputs = clean_roadworks(
        spark, *input_paths, new_scratch_path(spark, "clean-works")
    )
    combined_df = outputs["clean"].unionByName(
        outputs["quarantine"], allowMissingColumns=True
    )
    return combined_df.select(
        "work_id", "outcome", "start_time", "end_time", *COORDINATE_COLUMNS, "city_id"
    )


def roadwork_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``match_named_cities`` on the tables and return the matched roadworks."""
    input_paths = ROADWORKS.path(data_dir), CITIES.path(data_dir)
    outputs = match_named_cities(
        spark, *input_paths, new_scratch_path(spark, "named-cities")
    )
    return outputs["matched_works"].drop(*COORDINATE_COLUMNS)


def roadwork_nearest_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``match_nearest_cities`` on the tables and return each roadwork's city and distance."""
    input_paths = ROADWORKS.path(data_dir), CITIES.path(data_dir)
    outputs = match_nearest_cities(
        spark, *input_paths, new_scratch_path(spark, "nearest-cities")
    )
    return outputs["placed_works"].drop("distance_km", "period_days")
