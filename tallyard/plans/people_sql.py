"""DuckDB SQL equivalents of the queries in ``plans.people``."""

from tallyard.plans.shared_sql import JSON_OBJECTS

NAMES_BY_LENGTH = """
SELECT person_id, name, length(name)::INT AS name_length,
       row_number() OVER (ORDER BY length(name) DESC NULLS LAST, person_id) AS list_position
FROM people
"""

JSON_FIELD_DISCOVERY = f"""
SELECT member.key AS field_name, CASE
           WHEN member.type = 'VARCHAR' THEN 'string'
           WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
           ELSE 'number' END AS json_type,
       count(*) AS file_count, count(*) / (SELECT count(object) FROM {JSON_OBJECTS}) AS file_share
FROM {JSON_OBJECTS}, json_each(object) AS member
GROUP BY 1, 2
"""

REPEATED_PEOPLE = """
SELECT person_id, min(person_id) OVER alike AS first_person_id, count(*) OVER alike AS record_count
FROM (SELECT person_id, nullif(lower(trim(COLUMNS(* EXCLUDE person_id), ' ')), '') FROM people)
WHERE coalesce(name, address, phone) IS NOT NULL
WINDOW alike AS (PARTITION BY name, address, birth_date, phone, city)
QUALIFY person_id > first_person_id
"""
