"""DuckDB reference queries for the results of ``jobs.deliveries``."""

from tallyard.plans.shared_sql import VALIDATED_LINES

LOADED_PAYMENTS = f"""
SELECT line_id, txn_id, ts, cc_number, amt, category, gender, city, state, city_pop, job, dob,
       is_fraud
FROM {VALIDATED_LINES} WHERE verdict = 'good'
"""

MERGED_PAYMENTS = f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id) FROM ({LOADED_PAYMENTS})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY txn_id)
)
SELECT *, CASE WHEN txn_id IN (SELECT txn_id FROM card_transactions)
               THEN 'updated' ELSE 'inserted' END AS outcome
FROM latest
UNION ALL
SELECT DISTINCT *, 'kept' FROM card_transactions WHERE txn_id NOT IN (SELECT txn_id FROM latest)
"""
