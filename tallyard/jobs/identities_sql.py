"""DuckDB reference query for the result of ``jobs.identities``."""

from tallyard.plans.shared_sql import card_is_valid, pesel_is_valid

FLAGGED_IDENTITIES = f"""
SELECT *, {pesel_is_valid("national_id")} AS valid_pesel, {card_is_valid("cc_number")} AS valid_cc
FROM (
    SELECT identity_id, nullif(cc_number, '') AS cc_number, nullif(national_id, '') AS national_id
    FROM identities
)
"""
