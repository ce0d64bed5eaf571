"""DuckDB reference queries for the main results of ``jobs.demographics``."""

from tallyard.plans.shared_sql import STATE_HEAD_COUNTS

STATE_GROUP_COUNTS = f"SELECT * FROM {STATE_HEAD_COUNTS}"

STATE_POPULATION_SERIES = """
SELECT state_name, row_number() OVER (ORDER BY state_name NULLS LAST)::INT AS bar_position,
       count(*) AS city_count, sum(population)::BIGINT AS state_population
FROM cities GROUP BY state_name
"""

NATIONAL_GROUP_SERIES = f"""
SELECT unnest(['White', 'Black', 'Indian', 'Asian', 'Hawaiian', 'Other']) AS group_name,
       unnest([1, 2, 3, 4, 5, 6]) AS bar_position, unnest(totals) AS head_count
FROM (
    SELECT [sum(white), sum(black), sum(indian), sum(asian), sum(hawaiian), sum(other)] AS totals
    FROM {STATE_HEAD_COUNTS}
)
"""
