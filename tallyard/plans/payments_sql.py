"""DuckDB SQL equivalents of the queries in ``plans.payments``."""

from tallyard.plans.shared_sql import months_elapsed

FEMALE_CITY_RANKING = """
SELECT city, count(*) AS txn_count,
       row_number() OVER (ORDER BY count(*) DESC, city NULLS LAST) AS list_position
FROM card_transactions WHERE gender = 'F' GROUP BY city
"""

MALE_STATE_RANKING = """
SELECT state, count(*) AS txn_count,
       row_number() OVER (ORDER BY count(*), state NULLS LAST) AS list_position
FROM card_transactions WHERE gender = 'M' GROUP BY state
"""

TRANSACTION_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, count(*) - count(v) AS null_count,
           avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM card_transactions)
    """ for name in ("amt", "city_pop"))

JOB_AMOUNT_DEVIATION = """
SELECT *, job_mean - overall_mean AS deviation
FROM (
    SELECT job, count(amt) AS amt_count, avg(amt) AS job_mean,
           (SELECT avg(amt) FROM card_transactions) AS overall_mean
    FROM card_transactions GROUP BY job
)
"""

JOB_EFFECT_ON_AMOUNT = """
WITH used AS (
    SELECT job, amt, avg(amt) OVER (PARTITION BY job) AS job_mean, avg(amt) OVER () AS mean
    FROM card_transactions WHERE job IS NOT NULL AND amt IS NOT NULL
), sums AS (
    SELECT count(*) AS txn_count, count(DISTINCT job) AS job_count,
           coalesce(sum(pow(job_mean - mean, 2)), 0) AS ss_between,
           coalesce(sum(pow(amt - job_mean, 2)), 0) AS ss_within
    FROM used
)
SELECT *, ss_between / nullif(ss_between + ss_within, 0) AS explained_share,
       CASE WHEN job_count > 1 AND txn_count > job_count AND ss_within > 0
            THEN ss_between / (job_count - 1) / (ss_within / (txn_count - job_count))
       END AS f_statistic
FROM sums
"""

JOB_AMOUNT_OUTLIERS = """
SELECT DISTINCT * FROM (
    SELECT txn_id, job, amt, is_fraud, avg(amt) OVER w AS job_mean,
           (amt - avg(amt) OVER w) / stddev_samp(amt) OVER w AS z_score
    FROM card_transactions WHERE job IS NOT NULL AND amt IS NOT NULL
    WINDOW w AS (PARTITION BY job)
    QUALIFY min(amt) OVER w < max(amt) OVER w
) WHERE abs(z_score) > 3
"""

UNDER_21_TRANSACTIONS = """
SELECT txn_id, cc_number, amt, year(ts)::INT AS transaction_year, year(dob)::INT AS birth_year,
       (year(ts) - year(dob))::INT AS age,
       (year(ts) - year(dob) - (strftime(ts, '%m%d') < strftime(dob, '%m%d'))::INT)::INT
           AS completed_years
FROM card_transactions WHERE year(ts) - year(dob) < 21
"""

FIRST_LAST_TRANSACTION = """
WITH dated AS (
    SELECT txn_id, ts, cc_number, amt, category FROM card_transactions WHERE ts IS NOT NULL
)
(SELECT 'first' AS edge, * FROM dated ORDER BY ts, txn_id LIMIT 1)
UNION ALL
(SELECT 'last', * FROM dated ORDER BY ts DESC, txn_id DESC LIMIT 1)
"""

FRAUD_TIME_SPAN = f"""
SELECT *, {months_elapsed("first_ts", "last_ts")} AS elapsed_months
FROM (
    SELECT 'all' AS scope, count(ts) AS txn_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM card_transactions
    UNION ALL
    SELECT 'fraud', count(ts), min(ts), max(ts) FROM card_transactions WHERE is_fraud
)
"""

TOP_AMOUNTS_BY_CATEGORY = """
SELECT category, row_number() OVER w::INT AS amt_rank, txn_id, amt
FROM card_transactions WHERE amt IS NOT NULL
WINDOW w AS (PARTITION BY category ORDER BY amt DESC, txn_id) QUALIFY amt_rank <= 3
"""

TOP_FRAUDS_BY_CATEGORY = """
SELECT category, row_number() OVER w::INT AS amt_rank, txn_id, ts, cc_number, amt
FROM card_transactions WHERE amt IS NOT NULL AND is_fraud
WINDOW w AS (PARTITION BY category ORDER BY amt DESC, txn_id) QUALIFY amt_rank <= 3
"""


def card_trends_query(relation: str) -> str:
    """Build SQL for each card's consecutive-payment trend counts and verdict over ``relation``."""
    return f"""
    SELECT cc_number, count(*) AS txn_count, count(*) FILTER (amt > previous) AS rising,
           count(*) FILTER (amt < previous) AS falling, count(*) FILTER (amt = previous) AS flat,
           CASE WHEN rising > falling THEN 'rising' WHEN falling > rising THEN 'falling'
                ELSE 'tie' END AS verdict
    FROM (
        SELECT cc_number, amt,
               lag(amt) OVER (PARTITION BY cc_number ORDER BY ts, txn_id) AS previous
        FROM {relation} WHERE cc_number IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL
    ) GROUP BY cc_number
    """


CARD_AMOUNT_TRENDS = card_trends_query("card_transactions")

CARD_ACTIVITY_SUMMARY = f"""
SELECT *, {months_elapsed("first_ts", "last_ts")} AS elapsed_months
FROM (
    SELECT cc_number, count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
           coalesce(round(sum(amt), 2), 0) AS total_amt, min(ts) AS first_ts, max(ts) AS last_ts
    FROM card_transactions WHERE cc_number IS NOT NULL GROUP BY cc_number
)
"""

FRAUD_RATE_BY_AGE_BAND = """
SELECT category,
       CASE WHEN year(ts) >= year(dob) THEN (year(ts) - year(dob)) // 10 * 10 END::INT AS age_from,
       count(*) AS txn_count, count(is_fraud) AS labelled_count,
       count(*) FILTER (is_fraud) AS fraud_count, avg(is_fraud::INT) AS fraud_rate,
       avg(amt) FILTER (is_fraud) AS mean_fraud_amt
FROM card_transactions GROUP BY category, age_from
"""

STATE_MONTHLY_CHANGES = """
WITH months AS (
    SELECT state, date_trunc('month', ts)::DATE AS month_start, round(sum(amt), 2) AS total_amt
    FROM card_transactions WHERE ts IS NOT NULL AND amt IS NOT NULL GROUP BY state, month_start
)
SELECT m.*, p.total_amt AS previous_amt,
       ['falling', 'flat', 'rising'][sign(m.total_amt - p.total_amt) + 2] AS direction
FROM months m LEFT JOIN months p
    ON p.state IS NOT DISTINCT FROM m.state AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""
