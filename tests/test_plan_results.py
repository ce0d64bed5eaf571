"""Test every analysis that has reference SQL on sample, edge-case and empty tables."""

import pytest

from tallyard.plans import (
    crosschecks,
    crosschecks_sql,
    deliveries,
    deliveries_sql,
    demographics,
    demographics_sql,
    histories,
    histories_sql,
    identities,
    identities_sql,
    payments,
    payments_sql,
    people,
    people_sql,
    roadworks,
    roadworks_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    crosschecks.state_spending_per_resident: crosschecks_sql.STATE_SPENDING_PER_RESIDENT,
    crosschecks.transaction_city_reconciliation: crosschecks_sql.TRANSACTION_CITY_RECONCILIATION,
    crosschecks.cardholder_identity_check: crosschecks_sql.CARDHOLDER_IDENTITY_CHECK,
    crosschecks.card_network_spending: crosschecks_sql.CARD_NETWORK_SPENDING,
    crosschecks.spending_during_roadworks: crosschecks_sql.SPENDING_DURING_ROADWORKS,
    deliveries.transaction_file_audit: deliveries_sql.TRANSACTION_FILE_AUDIT,
    deliveries.csv_type_inference: deliveries_sql.CSV_TYPE_INFERENCE,
    demographics.cities_with_shares: demographics_sql.CITIES_WITH_SHARES,
    demographics.cities_without_shares: demographics_sql.CITIES_WITHOUT_SHARES,
    demographics.state_coverage_gaps: demographics_sql.STATE_COVERAGE_GAPS,
    demographics.state_share_percentages: demographics_sql.STATE_SHARE_PERCENTAGES,
    demographics.state_stacked_series: demographics_sql.STATE_STACKED_SERIES,
    histories.card_spending_velocity: histories_sql.CARD_SPENDING_VELOCITY,
    histories.cardholder_place_history: histories_sql.CARDHOLDER_PLACE_HISTORY,
    histories.feed_lateness: histories_sql.FEED_LATENESS,
    identities.national_id_details: identities_sql.NATIONAL_ID_DETAILS,
    identities.card_number_details: identities_sql.CARD_NUMBER_DETAILS,
    identities.identifier_failure_reasons: identities_sql.IDENTIFIER_FAILURE_REASONS,
    identities.national_id_zero_repair: identities_sql.NATIONAL_ID_ZERO_REPAIR,
    identities.birth_cohorts_by_sex: identities_sql.BIRTH_COHORTS_BY_SEX,
    payments.female_city_ranking: payments_sql.FEMALE_CITY_RANKING,
    payments.male_state_ranking: payments_sql.MALE_STATE_RANKING,
    payments.transaction_column_profile: payments_sql.TRANSACTION_COLUMN_PROFILE,
    payments.job_amount_deviation: payments_sql.JOB_AMOUNT_DEVIATION,
    payments.job_effect_on_amount: payments_sql.JOB_EFFECT_ON_AMOUNT,
    payments.job_amount_outliers: payments_sql.JOB_AMOUNT_OUTLIERS,
    payments.under_21_transactions: payments_sql.UNDER_21_TRANSACTIONS,
    payments.first_last_transaction: payments_sql.FIRST_LAST_TRANSACTION,
    payments.fraud_time_span: payments_sql.FRAUD_TIME_SPAN,
    payments.top_amounts_by_category: payments_sql.TOP_AMOUNTS_BY_CATEGORY,
    payments.top_frauds_by_category: payments_sql.TOP_FRAUDS_BY_CATEGORY,
    payments.card_amount_trends: payments_sql.CARD_AMOUNT_TRENDS,
    payments.card_activity_summary: payments_sql.CARD_ACTIVITY_SUMMARY,
    payments.fraud_rate_by_age_band: payments_sql.FRAUD_RATE_BY_AGE_BAND,
    payments.state_monthly_changes: payments_sql.STATE_MONTHLY_CHANGES,
    people.names_by_length: people_sql.NAMES_BY_LENGTH,
    people.json_field_discovery: people_sql.JSON_FIELD_DISCOVERY,
    people.repeated_people: people_sql.REPEATED_PEOPLE,
    roadworks.repeated_roadwork_reports: roadworks_sql.REPEATED_ROADWORK_REPORTS,
    roadworks.roadwork_km_and_days: roadworks_sql.ROADWORK_KM_AND_DAYS,
    roadworks.roadwork_whole_numbers: roadworks_sql.ROADWORK_WHOLE_NUMBERS,
    roadworks.roadwork_length_check: roadworks_sql.ROADWORK_LENGTH_CHECK,
    roadworks.roadwork_state_year_stats: roadworks_sql.ROADWORK_STATE_YEAR_STATS,
    roadworks.longest_roadworks_by_state: roadworks_sql.LONGEST_ROADWORKS_BY_STATE,
    roadworks.open_roadworks_per_day: roadworks_sql.OPEN_ROADWORKS_PER_DAY,
    roadworks.roadwork_unmatched_places: roadworks_sql.ROADWORK_UNMATCHED_PLACES,
    roadworks.roadwork_city_agreement: roadworks_sql.ROADWORK_CITY_AGREEMENT,
    roadworks.city_roadwork_burden: roadworks_sql.CITY_ROADWORK_BURDEN,
    roadworks.residents_near_roadworks: roadworks_sql.RESIDENTS_NEAR_ROADWORKS,
    roadworks.roadwork_clashes: roadworks_sql.ROADWORK_CLASHES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
