"""DuckDB SQL equivalents of the queries in ``plans.deliveries``."""

from tallyard.plans.shared_sql import (
    VALIDATED_LINES,
    PARSED_CSV_FIELDS,
    try_parse_double,
    try_parse_date,
    try_parse_timestamp,
    try_parse_integer,
)

TRANSACTION_FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (verdict = 'header') AS headers,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'missing_id') AS missing_id,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'good') AS good
FROM {VALIDATED_LINES} GROUP BY file_name
"""

CSV_TYPE_INFERENCE = f"""
SELECT file_name, field_number::INT AS field_number, count(v) AS value_count, CASE
    WHEN count(v) = 0 OR field_number = 3 THEN 'string'
    WHEN count(v) = count({try_parse_integer("v", "INT")}) THEN 'int'
    WHEN count(v) = count({try_parse_integer("v", "BIGINT")}) THEN 'bigint'
    WHEN count(v) = count({try_parse_double("v")}) THEN 'double'
    WHEN count(v) = count({try_parse_date("v")}) THEN 'date'
    WHEN count(v) = count({try_parse_timestamp("v")}) THEN 'timestamp'
    WHEN bool_and(v IN ('true', 'false')) THEN 'boolean'
    ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest(range(1, 13)) AS field_number, unnest(f) AS v
    FROM {PARSED_CSV_FIELDS} WHERE f IS NOT NULL AND NOT is_header
) GROUP BY file_name, field_number
"""
