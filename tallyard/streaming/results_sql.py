"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from tallyard.plans.payments_sql import card_trends_query
from tallyard.plans.shared_sql import (
    PARSED_PEOPLE,
    TOTAL_KM,
    card_is_valid,
    nearest_cities,
    pesel_is_valid,
    try_parse_date,
)

LANDED_PAYMENTS = "SELECT DISTINCT * FROM card_transactions"

WEEKLY_FRAUD_RATES = """
SELECT category, ts::DATE - range::INT AS window_start, count(*) AS txn_count,
       count(is_fraud) AS labelled_count, count(*) FILTER (is_fraud) AS fraud_count,
       avg(is_fraud::INT) AS fraud_rate
FROM card_transactions, range(7) WHERE ts IS NOT NULL GROUP BY category, window_start
"""

TOP_FRAUDS = f"""
SELECT category, row_number() OVER w::INT AS amt_rank, txn_id, cc_number, amt
FROM ({LANDED_PAYMENTS}) WHERE is_fraud AND amt IS NOT NULL
WINDOW w AS (PARTITION BY category ORDER BY amt DESC, txn_id) QUALIFY amt_rank <= 3
"""

CARD_TRENDS = card_trends_query(f"({LANDED_PAYMENTS})")

CARD_BURSTS = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY cc_number ORDER BY ts) > INTERVAL 30 MINUTE AS is_new
    FROM card_transactions WHERE cc_number IS NOT NULL AND ts IS NOT NULL
)
SELECT cc_number, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS txn_count,
       count(*) FILTER (is_fraud) AS fraud_count, max(amt) AS max_amt
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY cc_number ORDER BY ts) AS run FROM gaps)
GROUP BY cc_number, run HAVING count(*) >= 3
"""

PEOPLE_BY_CITY = f"""
SELECT nullif(city, '') AS city, count(*) AS people_count,
       min({try_parse_date("birth_date")}) AS first_birth, max({try_parse_date("birth_date")}) AS last_birth
FROM {PARSED_PEOPLE} GROUP BY 1
"""

SCREENING_OUTCOMES = f"""
SELECT identity_id, ['bad_both', 'bad_national_id', 'bad_card', 'accepted'][
    1 + 2 * ({pesel_is_valid("national_id")})::INT + ({card_is_valid("cc_number")})::INT] AS outcome
FROM identities
"""

CITY_YEAR_TOTALS = f"""
SELECT city_id, year(start_time)::INT AS start_year, count(*) AS work_count, {TOTAL_KM} AS total_km
FROM roadworks LEFT JOIN {nearest_cities("roadworks")} USING (work_id) GROUP BY city_id, start_year
"""
