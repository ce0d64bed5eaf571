"""DuckDB SQL equivalents of the jobs in ``jobs.roadworks``."""

from tallyard.plans.roadworks_sql import REPEATED_ROADWORK_REPORTS
from tallyard.plans.shared_sql import (
    DISTANCE_KM,
    HAVERSINE_KM,
    PERIOD_DAYS,
    START_HAS_VALID_COORDS,
    WORKS_OF_2020,
    nearest_cities,
)

WORKS_WITH_NAMED_CITY = f"""
SELECT work_id, city_id, w.state, w.city, start_time, end_time, {DISTANCE_KM} AS distance_km,
       {PERIOD_DAYS} AS period_days, lat AS city_lat, lng AS city_lng
FROM {WORKS_OF_2020} w JOIN cities c ON c.state_id = w.state AND c.city = w.city
"""

WORKS_WITH_NEAREST_CITY = f"""
SELECT w.work_id, c.city_id, c.city, c.state_id, km AS city_distance_km
FROM {WORKS_OF_2020} w
LEFT JOIN {nearest_cities(WORKS_OF_2020)} n ON n.work_id = w.work_id
LEFT JOIN cities c ON c.city_id = n.city_id
"""

CLEANING_OUTCOMES = f"""
SELECT work_id, outcome, start_time, end_time, start_lat, start_lng, end_lat, end_lng, city_id
FROM (
    SELECT *, CASE
        WHEN (end_time >= start_time) IS NOT TRUE THEN 'bad_time'
        WHEN ({START_HAS_VALID_COORDS}) IS NOT TRUE OR (start_lat = 0 AND start_lng = 0) THEN 'bad_point'
        WHEN work_id IN (SELECT work_id FROM ({REPEATED_ROADWORK_REPORTS})) THEN 'repeat'
        ELSE 'clean' END AS outcome
    FROM roadworks) w
LEFT JOIN cities c ON outcome = 'clean'
    AND lower(trim(nullif(w.state, ''), ' ')) = lower(trim(nullif(c.state_id, ''), ' '))
    AND lower(trim(nullif(w.city, ''), ' ')) = lower(trim(nullif(c.city, ''), ' '))
QUALIFY 1 = row_number() OVER (PARTITION BY work_id ORDER BY
    CASE WHEN abs(lat) <= 90 AND abs(lng) <= 180 THEN round({HAVERSINE_KM}, 9) END, city_id)
"""
