"""DuckDB SQL equivalents of the jobs in ``jobs.people``."""

from tallyard.plans.shared_sql import PARSED_PEOPLE, try_parse_date

_STORED_COLUMNS_SQL = """person_id, nullif(name, '') AS name, nullif(address, '') AS address,
    nullif(birth_date, '') AS birth_date, nullif(phone, '') AS phone, nullif(city, '') AS city"""

CITY_BIRTH_DATES = f"""
SELECT row_number() OVER (ORDER BY birth_date NULLS LAST) AS list_position, birth_date
FROM (SELECT {_STORED_COLUMNS_SQL} FROM {PARSED_PEOPLE}) WHERE city = 'South Pamela'
"""

BIRTH_MONTH_STATISTICS = f"""
WITH months AS (
    SELECT month({try_parse_date("birth_date")})::INT AS birth_month, count(*) AS people_count
    FROM {PARSED_PEOPLE} GROUP BY birth_month
)
SELECT *, birth_month IS NOT NULL AND people_count = (
           SELECT max(people_count) FROM months WHERE birth_month IS NOT NULL) AS is_peak,
       (SELECT avg(length(name)) FROM {PARSED_PEOPLE}) AS mean_name_length
FROM months
"""

LOADED_PERSON_FILES = f"""
SELECT f.person_id, p.person_id IS NOT NULL AS readable, name, address,
       {try_parse_date("p.birth_date")} AS birth_date, phone, city
FROM person_files f LEFT JOIN {PARSED_PEOPLE} p ON p.person_id = f.person_id
"""

EXPORTED_PEOPLE = "SELECT * FROM people"

STORED_PEOPLE = f"SELECT {_STORED_COLUMNS_SQL} FROM people"

MERGED_PEOPLE = f"""
SELECT {_STORED_COLUMNS_SQL}, CASE WHEN person_id IN (SELECT person_id FROM people)
                          THEN 'updated' ELSE 'inserted' END AS outcome
FROM {PARSED_PEOPLE}
UNION ALL
SELECT {_STORED_COLUMNS_SQL}, 'kept' FROM people
WHERE person_id NOT IN (SELECT person_id FROM {PARSED_PEOPLE})
"""
