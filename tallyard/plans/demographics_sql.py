"""DuckDB SQL equivalents of the queries in ``plans.demographics``."""

from tallyard.plans.shared_sql import STATE_HEAD_COUNTS
from tallyard.sources.datasets import DEMOGRAPHIC_GROUPS

CITIES_WITH_SHARES = """
SELECT city_id, city, state_id, state_name, population, white, black, indian, asian, hawaiian, other
FROM cities JOIN state_shares ON state = state_name
"""

CITIES_WITHOUT_SHARES = (
    "SELECT * FROM cities ANTI JOIN state_shares ON state = state_name"
)

STATE_COVERAGE_GAPS = """
SELECT 'cities' AS side, state_name, count(*) AS row_count
FROM cities ANTI JOIN state_shares ON state = state_name GROUP BY state_name
UNION ALL
SELECT 'state_shares', state, count(*)
FROM state_shares ANTI JOIN cities ON state = state_name GROUP BY state
"""

_PERCENTAGES = ", ".join(
    f"""format('{{:,.2f}}', round_even(({group}::DECIMAL(28, 14) * 10000)::DOUBLE, 0) / 100)
        AS {group}_pct"""
    for group in DEMOGRAPHIC_GROUPS
)

STATE_SHARE_PERCENTAGES = f"""
SELECT state_name, state_population, {_PERCENTAGES}
FROM (SELECT state_name, sum(population)::BIGINT AS state_population FROM cities GROUP BY 1)
JOIN state_shares ON state = state_name
"""

STATE_STACKED_SERIES = f"""
SELECT *, lower_edge + coalesce(head_count, 0) AS upper_edge
FROM (
    SELECT *, coalesce(sum(head_count) OVER (
        PARTITION BY state_name ORDER BY group_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower_edge
    FROM (
        SELECT state_name,
               unnest(['White', 'Black', 'Indian', 'Asian', 'Hawaiian', 'Other']) AS group_name,
               unnest([white, black, indian, asian, hawaiian, other]) AS head_count
        FROM {STATE_HEAD_COUNTS}
    )
)
"""
