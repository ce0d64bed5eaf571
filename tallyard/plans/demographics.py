"""Analyses of cities and state-level demographic shares."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.aggregates import group_totals
from tallyard.operators.columns import format_percent
from tallyard.operators.joins import (
    join_with_suffix,
    reconcile_keys,
    find_unmatched_rows,
)
from tallyard.operators.shares import apportion, stacked_series
from tallyard.sources.datasets import CITIES, DEMOGRAPHIC_GROUPS, STATE_SHARES

CITY_SHARES_JOIN_KEYS = {"state_name": "state"}


def join_city_shares(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Inner-join cities to their state's demographic shares."""
    return join_with_suffix(cities, shares, CITY_SHARES_JOIN_KEYS).select(
        "city_id", "city", "state_id", "state_name", "population", *DEMOGRAPHIC_GROUPS
    )


def state_shares(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum city populations by state and inner-join the totals to the demographic shares."""
    state_populations = group_totals(
        cities, ["state_name"], "population", out="state_population"
    )
    return join_with_suffix(state_populations, shares, CITY_SHARES_JOIN_KEYS).drop(
        "state"
    )


def state_head_counts(cities: DataFrame, shares: DataFrame) -> DataFrame:
    """Return each state's population and its head count per demographic group."""
    return apportion(
        state_shares(cities, shares), "state_population", DEMOGRAPHIC_GROUPS
    )


def _read_cities_and_shares(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return CITIES.read(spark, data_dir), STATE_SHARES.read(spark, data_dir)


def cities_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city to its state's demographic shares, dropping unmatched cities."""
    return join_city_shares(*_read_cities_and_shares(spark, data_dir))


def cities_without_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities excluded from head counts because their state has no demographic shares."""
    return find_unmatched_rows(
        *_read_cities_and_shares(spark, data_dir), CITY_SHARES_JOIN_KEYS
    )


def state_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states present in only one of the cities and state shares tables."""
    table_names = (CITIES.name, STATE_SHARES.name)
    return reconcile_keys(
        *_read_cities_and_shares(spark, data_dir), CITY_SHARES_JOIN_KEYS, table_names
    )


def state_share_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's population with its demographic shares formatted as percentages."""
    return format_percent(
        state_shares(*_read_cities_and_shares(spark, data_dir)), DEMOGRAPHIC_GROUPS
    )


def state_stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart segments per state, with the groups in alphabetical order."""
    head_counts = state_head_counts(*_read_cities_and_shares(spark, data_dir))
    series = {group.title(): group for group in sorted(DEMOGRAPHIC_GROUPS)}
    return stacked_series(head_counts, "state_name", series).withColumnsRenamed(
        {"series": "group_name", "value": "head_count"}
    )
