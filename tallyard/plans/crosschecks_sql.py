"""DuckDB SQL equivalents of the queries in ``plans.crosschecks``."""

from tallyard.plans.shared_sql import CARD_NETWORK, DECODED_IDENTITIES, card_is_valid

STATE_SPENDING_PER_RESIDENT = """
SELECT s.*, state_population, total_amt / nullif(state_population, 0) AS amt_per_resident,
       fraud_count * 1000000 / nullif(state_population, 0) AS frauds_per_million
FROM (
    SELECT state, year(ts)::INT AS txn_year, count(*) AS txn_count,
           coalesce(round(sum(amt), 2), 0) AS total_amt, count(*) FILTER (is_fraud) AS fraud_count
    FROM card_transactions GROUP BY state, txn_year
) s LEFT JOIN (
    SELECT state_id, sum(population)::BIGINT AS state_population FROM cities GROUP BY state_id
) ON state_id = state
"""

TRANSACTION_CITY_RECONCILIATION = """
SELECT t.state, t.city, count(*) AS txn_count, coalesce(max(len(populations)), 0) AS listed_cities,
       count(*) FILTER (list_contains(populations, city_pop)) AS agreeing_count,
       CASE WHEN listed_cities = 0 THEN 'unlisted' WHEN agreeing_count = txn_count THEN 'agrees'
            ELSE 'differs' END AS status
FROM card_transactions t LEFT JOIN (
    SELECT state_id, city, list(population) AS populations FROM cities GROUP BY state_id, city
) c ON c.state_id = t.state AND c.city = t.city
GROUP BY t.state, t.city
"""

CARDHOLDER_IDENTITY_CHECK = f"""
WITH decoded AS {DECODED_IDENTITIES}, cards AS (
    SELECT cc_number, count(*) AS txn_count, count(*) FILTER (EXISTS (
        FROM decoded d
        WHERE d.cc_number = t.cc_number AND d.birth_date = t.dob AND d.sex = t.gender
    )) AS confirmed_count
    FROM card_transactions t WHERE cc_number IS NOT NULL GROUP BY cc_number
)
SELECT cc_number, txn_count, count(identity_id) AS identity_count, confirmed_count,
       CASE WHEN count(birth_date) = 0 THEN 'unknown'
            WHEN confirmed_count = txn_count THEN 'confirmed'
            WHEN confirmed_count = 0 THEN 'mismatch' ELSE 'partial' END AS status
FROM cards LEFT JOIN decoded USING (cc_number) GROUP BY cc_number, txn_count, confirmed_count
"""

CARD_NETWORK_SPENDING = f"""
SELECT CASE WHEN {card_is_valid("cc_number")} THEN {CARD_NETWORK} ELSE 'invalid' END AS network,
       year(ts)::INT AS txn_year, count(*) AS txn_count, count(DISTINCT cc_number) AS card_count,
       coalesce(round(sum(amt), 2), 0) AS total_amt, count(*) FILTER (is_fraud) AS fraud_count
FROM card_transactions GROUP BY 1, 2
"""

SPENDING_DURING_ROADWORKS = """
SELECT state, city, count(*) AS txn_count, count(*) FILTER (open_works > 0) AS during_count,
       avg(amt) FILTER (open_works > 0) AS mean_amt_during,
       avg(amt) FILTER (open_works = 0) AS mean_amt_otherwise, max(open_works) AS max_open_works
FROM (
    SELECT state, city, amt, (
        SELECT count(*) FROM roadworks w
        WHERE w.state = t.state AND w.city = t.city AND t.ts BETWEEN w.start_time AND w.end_time
    ) AS open_works
    FROM card_transactions t WHERE state IS NOT NULL AND city IS NOT NULL AND ts IS NOT NULL
) GROUP BY state, city
"""
