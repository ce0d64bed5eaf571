"""Jobs that compute head counts and chart series from cities and state population shares."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.joins import find_unmatched_rows
from tallyard.operators.shares import bar_series, column_totals
from tallyard.plans.demographics import (
    CITY_SHARES_JOIN_KEYS,
    join_city_shares,
    state_head_counts,
)
from tallyard.sources.datasets import CITIES, DEMOGRAPHIC_GROUPS, STATE_SHARES
from tallyard.sources.files import read_export, write_outputs
from tallyard.workspace import new_scratch_path


def count_state_groups(
    spark: SparkSession, cities: str, shares: str, output: str
) -> dict[str, DataFrame]:
    """Reconcile cities with state shares and compute head counts by state and demographic group.

    Writes ``head_counts``, ``cities_with_shares``, and the unmatched rows from each side:
    ``cities_without_shares`` and ``shares_without_cities``.
    """
    cities_df = read_export(spark, cities, CITIES)
    shares_df = read_export(spark, shares, STATE_SHARES)
    results = {
        "head_counts": state_head_counts(cities_df, shares_df),
        "cities_with_shares": join_city_shares(cities_df, shares_df),
        "cities_without_shares": find_unmatched_rows(
            cities_df, shares_df, CITY_SHARES_JOIN_KEYS
        ),
        "shares_without_cities": find_unmatched_rows(
            shares_df, cities_df, {"state": "state_name"}
        ),
    }
    return write_outputs(output, results)


def chart_state_population(
    spark: SparkSession, cities: str, output: str
) -> dict[str, DataFrame]:
    """Write the ``series`` for a bar chart of population by state, ordered by state name."""
    series = bar_series(read_export(spark, cities, CITIES), "state_name", "population")
    rename_map = {"row_count": "city_count", "value": "state_population"}
    return write_outputs(output, {"series": series.withColumnsRenamed(rename_map)})


def chart_national_groups(
    spark: SparkSession, cities: str, shares: str, output: str
) -> dict[str, DataFrame]:
    """Write the ``series`` for a bar chart of national population by demographic group."""
    head_counts = state_head_counts(
        read_export(spark, cities, CITIES), read_export(spark, shares, STATE_SHARES)
    )
    series = column_totals(
        head_counts, {group.title(): group for group in DEMOGRAPHIC_GROUPS}
    )
    rename_map = {"series": "group_name", "value": "head_count"}
    return write_outputs(output, {"series": series.withColumnsRenamed(rename_map)})


def state_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``count_state_groups`` on the tables and return the head counts."""
    inputs = CITIES.path(data_dir), STATE_SHARES.path(data_dir)
    return count_state_groups(spark, *inputs, new_scratch_path(spark, "state-groups"))[
        "head_counts"
    ]


def state_population_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chart_state_population`` on the cities table and return the series."""
    output = new_scratch_path(spark, "state-chart")
    return chart_state_population(spark, CITIES.path(data_dir), output)["series"]


def national_group_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chart_national_groups`` on the tables and return the series."""
    inputs = CITIES.path(data_dir), STATE_SHARES.path(data_dir)
    return chart_national_groups(
        spark, *inputs, new_scratch_path(spark, "group-chart")
    )["series"]
