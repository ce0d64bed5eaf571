"""DuckDB SQL reference queries for the results of ``plans.roadworks``."""

from tallyard.plans.shared_sql import (
    DISTANCE_KM,
    HAVERSINE_KM,
    CITIES_WITH_VALID_COORDS,
    PERIOD_DAYS,
    START_HAS_VALID_COORDS,
    TOTAL_KM,
    WORKS_OF_2020,
    nearest_cities,
)

ROADWORK_KM_AND_DAYS = f"""
SELECT work_id, distance_mi, {DISTANCE_KM} AS distance_km, {PERIOD_DAYS} AS period_days
FROM roadworks
"""

ROADWORK_WHOLE_NUMBERS = """
SELECT work_id, TRY_CAST(trunc(start_lat) AS INT) AS start_lat,
       TRY_CAST(trunc(start_lng) AS INT) AS start_lng, TRY_CAST(trunc(end_lat) AS INT) AS end_lat,
       TRY_CAST(trunc(end_lng) AS INT) AS end_lng,
       TRY_CAST(trunc(distance_mi) AS INT) AS distance_mi
FROM roadworks
"""

ROADWORK_LENGTH_CHECK = f"""
SELECT work_id, {DISTANCE_KM} AS distance_km,
       CASE WHEN {START_HAS_VALID_COORDS} AND abs(lat) <= 90 AND abs(lng) <= 180
            THEN {HAVERSINE_KM} END AS straight_km,
       CASE WHEN coalesce(distance_mi < 0, true) THEN 'unmeasured'
            WHEN straight_km IS NULL THEN 'unlocated'
            WHEN distance_km < straight_km / 2 - 0.5 THEN 'too_short'
            WHEN distance_km > straight_km * 10 + 0.5 THEN 'too_long'
            ELSE 'plausible' END AS verdict
FROM (SELECT *, end_lat AS lat, end_lng AS lng FROM roadworks)
"""

ROADWORK_STATE_YEAR_STATS = f"""
SELECT state, year(start_time)::INT AS start_year, count(*) AS work_count,
       count(days) AS timed_count, avg(days) AS mean_days, min(days) AS min_days,
       max(days) AS max_days, {TOTAL_KM} AS total_km
FROM (SELECT *, CASE WHEN end_time >= start_time THEN {PERIOD_DAYS} END AS days FROM roadworks)
GROUP BY state, start_year
"""

LONGEST_ROADWORKS_BY_STATE = f"""
SELECT state, row_number() OVER w::INT AS days_rank, work_id, city, {PERIOD_DAYS} AS period_days,
       {DISTANCE_KM} AS distance_km
FROM {WORKS_OF_2020}
WINDOW w AS (PARTITION BY state ORDER BY {PERIOD_DAYS} DESC, work_id) QUALIFY days_rank <= 3
"""

OPEN_ROADWORKS_PER_DAY = """
SELECT state, work_date, count(*) AS open_count,
       count(*) FILTER (start_time::DATE = work_date) AS started_count,
       count(*) FILTER (end_time::DATE = work_date) AS ended_count
FROM roadworks JOIN (SELECT DATE '2020-01-01' + range::INT AS work_date FROM range(366))
    ON work_date BETWEEN start_time::DATE AND end_time::DATE
WHERE end_time >= start_time GROUP BY state, work_date
"""

ROADWORK_UNMATCHED_PLACES = """
SELECT *, CASE
    WHEN state IS NULL OR city IS NULL THEN 'missing'
    WHEN EXISTS (
        FROM cities c WHERE lower(trim(c.state_id, ' ')) = lower(trim(p.state, ' '))
            AND lower(trim(c.city, ' ')) = lower(trim(p.city, ' '))
    ) THEN 'spelling'
    ELSE 'unlisted' END AS reason
FROM (
    SELECT w.state, w.city, count(*) AS work_count, min(work_id) AS first_work_id
    FROM roadworks w ANTI JOIN cities c ON c.state_id = w.state AND c.city = w.city
    GROUP BY w.state, w.city
) p
"""

ROADWORK_CITY_AGREEMENT = f"""
SELECT state, count(*) AS work_count, count(*) FILTER (is_nearest) AS named_nearest,
       count(*) FILTER (is_listed AND NOT is_nearest) AS named_other,
       count(*) FILTER (NOT is_listed) AS named_unlisted
FROM (
    SELECT w.state, count(c.city_id) > 0 AS is_listed,
           count(*) FILTER (c.city_id = n.city_id) > 0 AS is_nearest
    FROM roadworks w JOIN {nearest_cities("roadworks")} n USING (work_id)
    LEFT JOIN cities c ON c.state_id = w.state AND c.city = w.city
    GROUP BY w.work_id, w.state
) GROUP BY state
"""

CITY_ROADWORK_BURDEN = f"""
SELECT c.city_id, c.city, c.state_id, count(work_id) AS work_count,
       coalesce(sum({PERIOD_DAYS}), 0)::BIGINT AS total_days, {TOTAL_KM} AS total_km,
       CASE WHEN population > 0 THEN count(work_id) * 1000 / population END AS works_per_1000
FROM cities c LEFT JOIN (
    SELECT * FROM roadworks JOIN {nearest_cities(WORKS_OF_2020)} USING (work_id)
    WHERE end_time >= start_time
) w ON w.city_id = c.city_id
GROUP BY c.city_id, c.city, c.state_id, population
"""

RESIDENTS_NEAR_ROADWORKS = f"""
WITH works AS (SELECT * FROM {WORKS_OF_2020} WHERE {START_HAS_VALID_COORDS})
SELECT work_id, count(city_id) AS city_count, coalesce(sum(population), 0)::BIGINT AS residents
FROM works LEFT JOIN (
    SELECT work_id, city_id, population FROM works, {CITIES_WITH_VALID_COORDS} WHERE {HAVERSINE_KM} <= 25
) USING (work_id)
GROUP BY work_id
"""

_REPORT_COLUMNS = """start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi,
    nullif(city, ''), nullif(state, ''), nullif(description, '')"""

REPEATED_ROADWORK_REPORTS = f"""
SELECT work_id, min(work_id) OVER alike AS first_work_id, count(*) OVER alike AS report_count
FROM roadworks WHERE concat({_REPORT_COLUMNS}) != ''
WINDOW alike AS (PARTITION BY {_REPORT_COLUMNS})
QUALIFY work_id > first_work_id
"""

ROADWORK_CLASHES = f"""
WITH works AS (
    SELECT min(work_id) AS work_id, start_time, end_time, start_lat, start_lng FROM roadworks
    WHERE end_time >= start_time AND {START_HAS_VALID_COORDS} AND (start_lat != 0 OR start_lng != 0)
    GROUP BY {_REPORT_COLUMNS}
)
SELECT work_id, count(other_id) AS clash_count, min(other_id) AS first_clash_id
FROM works LEFT JOIN (
    SELECT work_id, other_id FROM works, works AS others(other_id, opens, closes, lat, lng)
    WHERE work_id != other_id AND opens <= end_time AND start_time <= closes AND {HAVERSINE_KM} <= 1
) USING (work_id)
GROUP BY work_id
"""
