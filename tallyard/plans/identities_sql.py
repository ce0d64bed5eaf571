"""DuckDB SQL equivalents of the queries in ``plans.identities``."""

from tallyard.plans.shared_sql import (
    CARD_NETWORK,
    DECODED_IDENTITIES,
    card_is_valid,
    pesel_is_valid,
)

NATIONAL_ID_DETAILS = (
    f"SELECT identity_id, valid_pesel, birth_date, sex FROM {DECODED_IDENTITIES}"
)

CARD_NUMBER_DETAILS = f"""
SELECT identity_id, valid_cc, CASE WHEN valid_cc THEN {CARD_NETWORK} END AS network,
       CASE WHEN valid_cc THEN left(cc_number, 6) END AS issuer_prefix,
       CASE WHEN valid_cc THEN right(cc_number, 4) END AS last_four
FROM (SELECT *, {card_is_valid("cc_number")} AS valid_cc FROM identities)
"""

IDENTIFIER_FAILURE_REASONS = f"""
SELECT identifier, CASE
           WHEN coalesce(number, '') = '' THEN 'missing'
           WHEN regexp_matches(number, '[^0-9]') THEN 'not_digits'
           WHEN NOT right_length THEN 'wrong_length'
           WHEN NOT is_valid THEN 'bad_checksum'
           ELSE 'valid' END AS verdict,
       count(*) AS record_count, count(*) / (SELECT count(*) FROM identities) AS record_share
FROM (
    SELECT 'national_id' AS identifier, national_id AS number,
           length(national_id) = 11 AS right_length, {pesel_is_valid("national_id")} AS is_valid
    FROM identities
    UNION ALL
    SELECT 'cc_number', cc_number, length(cc_number) BETWEEN 12 AND 19, {card_is_valid("cc_number")}
    FROM identities
) GROUP BY identifier, verdict
"""

NATIONAL_ID_ZERO_REPAIR = f"""
SELECT *, {pesel_is_valid("padded_id")} AS repaired
FROM (
    SELECT identity_id, national_id, lpad(national_id, 11, '0') AS padded_id
    FROM identities WHERE regexp_full_match(national_id, '[0-9]{{8,10}}')
)
"""

BIRTH_COHORTS_BY_SEX = f"""
SELECT year(birth_date)::INT AS birth_year, sex, count(*) AS record_count,
       count(DISTINCT national_id) AS person_count
FROM {DECODED_IDENTITIES} WHERE birth_date IS NOT NULL GROUP BY birth_year, sex
"""
