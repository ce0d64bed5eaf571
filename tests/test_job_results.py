"""Test the main result of every batch job on sample, edge-case and empty tables."""

from collections import Counter

import pytest

from tallyard.jobs import (
    deliveries,
    deliveries_sql,
    demographics,
    demographics_sql,
    identities,
    identities_sql,
    payments,
    payments_sql,
    people,
    people_sql,
    rehearsal,
    roadworks,
    roadworks_sql,
)
from tallyard.sources.synthetic import generate_people
from tests.support import assert_matches_sql, assert_same_rows, run_sql

EXPECTED_SQL = {
    deliveries.transaction_csv_load: deliveries_sql.LOADED_PAYMENTS,
    deliveries.transaction_upsert: deliveries_sql.MERGED_PAYMENTS,
    demographics.state_demographics_job: demographics_sql.STATE_GROUP_COUNTS,
    demographics.state_population_chart_job: demographics_sql.STATE_POPULATION_SERIES,
    demographics.national_group_totals_job: demographics_sql.NATIONAL_GROUP_SERIES,
    identities.identity_validation_job: identities_sql.FLAGGED_IDENTITIES,
    payments.transaction_csv_export: payments_sql.EXPORTED_PAYMENTS,
    payments.transaction_report_job: payments_sql.PAYMENT_REPORTS,
    payments.yearly_transaction_job: payments_sql.STATE_YEAR_AMOUNTS,
    people.city_birth_dates_job: people_sql.CITY_BIRTH_DATES,
    people.people_statistics_job: people_sql.BIRTH_MONTH_STATISTICS,
    people.person_json_load: people_sql.LOADED_PERSON_FILES,
    people.people_json_export: people_sql.EXPORTED_PEOPLE,
    people.people_partitioned_csv: people_sql.STORED_PEOPLE,
    people.people_partition_upsert: people_sql.MERGED_PEOPLE,
    roadworks.roadwork_cleaning_job: roadworks_sql.CLEANING_OUTCOMES,
    roadworks.roadwork_city_job: roadworks_sql.WORKS_WITH_NAMED_CITY,
    roadworks.roadwork_nearest_city_job: roadworks_sql.WORKS_WITH_NEAREST_CITY,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_exported_and_synthetic_people_are_written_to_table_and_partitions(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = rehearsal.people_generate_and_store_job(spark, input_dir).collect()
    loaded = run_sql(people_sql.STORED_PEOPLE, input_dir).fetchall()
    sources = {
        "exported": loaded,
        "invented": generate_people(spark, len(loaded), 42).collect(),
    }
    expected = [
        (source, *person) for source, records in sources.items() for person in records
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    partition_counts = Counter((row.source, row.city) for row in rows)
    assert all(
        row.filed_count == partition_counts[row.source, row.city] for row in rows
    )
