"""DuckDB reference queries for the main results of ``jobs.payments``."""


def _build_report_sql(
    name: str, label: str | None, measure: str, condition: str = "true"
) -> str:
    return f"""
    SELECT '{name}' AS report, {label or "'all'"} AS label, count(*) AS txn_count,
           avg({measure}) AS mean_value, min({measure})::DOUBLE AS min_value,
           max({measure})::DOUBLE AS max_value
    FROM card_transactions WHERE {condition} GROUP BY {label or "()"}
    """


PAYMENT_REPORTS = " UNION ALL ".join(
    [
        _build_report_sql("city_pop_by_gender", "gender", "city_pop"),
        _build_report_sql("amount_by_gender", "gender", "amt"),
        _build_report_sql("amount_by_category", "category", "amt"),
        _build_report_sql("amount_by_job", "job", "amt"),
        _build_report_sql("female_cities", "city", "amt", "gender = 'F'"),
        _build_report_sql("male_states", "state", "amt", "gender = 'M'"),
        _build_report_sql("amount_overall", None, "amt"),
        _build_report_sql(
            "under_21", None, "year(ts) - year(dob)", "year(ts) - year(dob) < 21"
        ),
    ]
)

STATE_YEAR_AMOUNTS = """
SELECT state, year(ts)::INT AS txn_year, count(*) AS txn_count, avg(amt) AS avg_amt,
       min(amt) AS min_amt, max(amt) AS max_amt
FROM card_transactions GROUP BY state, txn_year
"""

EXPORTED_PAYMENTS = """
SELECT * REPLACE (
    nullif(cc_number, '') AS cc_number, nullif(category, '') AS category,
    nullif(gender, '') AS gender, nullif(city, '') AS city, nullif(state, '') AS state,
    nullif(job, '') AS job
) FROM card_transactions
"""
