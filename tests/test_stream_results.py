"""Check each streaming job's result against reference SQL on sample, edge-case and empty data."""

import pytest

from tallyard.jobs import payments_sql
from tallyard.streaming import (
    cards,
    identities,
    payments,
    people,
    results_sql,
    roadworks,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    cards.stream_card_trends: results_sql.CARD_TRENDS,
    cards.stream_card_bursts: results_sql.CARD_BURSTS,
    identities.stream_identity_screening: results_sql.SCREENING_OUTCOMES,
    payments.stream_transaction_landing: results_sql.LANDED_PAYMENTS,
    payments.stream_state_year_stats: payments_sql.STATE_YEAR_AMOUNTS,
    payments.stream_weekly_fraud_rates: results_sql.WEEKLY_FRAUD_RATES,
    payments.stream_top_frauds: results_sql.TOP_FRAUDS,
    people.stream_people_by_city: results_sql.PEOPLE_BY_CITY,
    roadworks.stream_roadwork_city_totals: results_sql.CITY_YEAR_TOTALS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
