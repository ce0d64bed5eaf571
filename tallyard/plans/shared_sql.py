"""DuckDB SQL fragments shared by the reference queries.

They use naive algorithms, such as cross joins and per-digit loops, and share no logic with the
Spark code. They are meant for verifying results on small tables.
"""


def pesel_is_valid(column: str) -> str:
    """Return SQL that checks whether a string column is a valid PESEL."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{11}}') THEN list_sum(
        [{column}[i]::INT * [1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1][i] FOR i IN range(1, 12)]
    ) % 10 = 0 ELSE false END"""


def card_is_valid(column: str) -> str:
    """Return SQL that checks whether a string column is a Luhn-valid card number."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{12,19}}') THEN list_sum([
        CASE WHEN i % 2 = 1 THEN {column}[-i]::INT
             ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][{column}[-i]::INT + 1] END
        FOR i IN range(1, length({column}) + 1)
    ]) % 10 = 0 ELSE false END"""


def try_parse_date(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string column as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column} >= '0001' THEN TRY_CAST({column} AS DATE) END"""


def months_elapsed(start: str, end: str) -> str:
    """Return SQL for the months between two timestamps, assuming 31-day months."""
    return f"""round(date_diff('month', {start}, {end}) + CASE
        WHEN day({start}) = day({end}) THEN 0
        WHEN {start}::DATE = last_day({start}) AND {end}::DATE = last_day({end}) THEN 0
        ELSE (date_diff('second', date_trunc('month', {end}), {end})
              - date_diff('second', date_trunc('month', {start}), {start})) / 2678400 END, 8)"""


CARD_NETWORK = """CASE
    WHEN cc_number LIKE '4%' THEN 'visa'
    WHEN cc_number[:2]::INT BETWEEN 51 AND 55 OR cc_number[:4]::INT BETWEEN 2221 AND 2720
        THEN 'mastercard'
    WHEN cc_number[:2] IN ('34', '37') THEN 'amex'
    WHEN regexp_matches(cc_number, '^(6011|64[4-9]|65)') THEN 'discover'
    ELSE 'other' END"""

DECODED_IDENTITIES = f"""(
    SELECT *, CASE WHEN birth_date IS NULL THEN NULL
                   WHEN national_id[10]::INT % 2 = 1 THEN 'M' ELSE 'F' END AS sex
    FROM (
        SELECT *, CASE WHEN valid_pesel THEN TRY_CAST(concat_ws('-',
            [1900, 2000, 2100, 2200, 1800][national_id[3:4]::INT // 20 + 1] + national_id[1:2]::INT,
            national_id[3:4]::INT % 20, national_id[5:6]) AS DATE) END AS birth_date
        FROM (SELECT *, {pesel_is_valid("national_id")} AS valid_pesel FROM identities)
    )
)"""

STATE_HEAD_COUNTS = """(
    SELECT state_name, n AS state_population, n * white AS white, n * black AS black,
           n * indian AS indian, n * asian AS asian, n * hawaiian AS hawaiian, n * other AS other
    FROM (SELECT state_name, sum(population)::BIGINT AS n FROM cities GROUP BY state_name)
    JOIN state_shares ON state = state_name
)"""

WORKS_OF_2020 = (
    "(SELECT * FROM roadworks WHERE year(start_time) = 2020 AND year(end_time) = 2020)"
)
START_HAS_VALID_COORDS = (
    "start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180"
)
CITIES_WITH_VALID_COORDS = (
    "(SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)"
)
PERIOD_DAYS = "(end_time::DATE - start_time::DATE)::INT"
DISTANCE_KM = """CASE WHEN abs(distance_mi) < 1e12
    THEN round(distance_mi::DECIMAL(24, 9) * 1.61, 2)::DOUBLE ELSE distance_mi * 1.61 END"""
TOTAL_KM = "coalesce(1.61 * sum(distance_mi) FILTER (distance_mi >= 0), 0)"

HAVERSINE_KM = """2 * 6371.0088 * asin(least(1, sqrt(
    pow(sin(radians(lat - start_lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(start_lat)) * pow(sin(radians(lng - start_lng) / 2), 2))))"""


def nearest_cities(works_table: str) -> str:
    """Return a subquery of ``work_id``, nearest ``city_id`` and ``km`` per valid start point."""
    return f"""(
        SELECT work_id, arg_min(city_id, (round(km, 9), city_id)) AS city_id, min(km) AS km
        FROM (SELECT work_id, city_id, {HAVERSINE_KM} AS km FROM {works_table}, {CITIES_WITH_VALID_COORDS}
              WHERE {START_HAS_VALID_COORDS})
        GROUP BY work_id
    )"""


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

PARSED_CSV_FIELDS = f"""(
    SELECT *, starts_with(line, ',trans_date_trans_time,') AS is_header,
        CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{11}}') THEN [
            nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] END AS f
    FROM transaction_lines
)"""


def try_parse_integer(column: str, sql_type: str) -> str:
    """Return SQL that parses an integer string as ``sql_type``, or null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+') THEN TRY_CAST({column} AS {sql_type}) END"


def try_parse_double(column: str) -> str:
    """Return SQL that parses a string column as a double, or null if not a plain decimal."""
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?') THEN {column}::DOUBLE END"


def try_parse_timestamp(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd HH:mm:ss string as a timestamp, or null if invalid."""
    return f"""CASE WHEN length({column}) = 19 AND TRY_CAST({column} AS TIMESTAMP)::VARCHAR = {column}
        THEN {column}::TIMESTAMP END"""


VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN is_header THEN 'header'
        WHEN f IS NULL THEN 'bad_shape'
        WHEN f[1] IS NULL THEN 'missing_id'
        WHEN txn_id IS NULL OR (ts IS NULL AND f[2] IS NOT NULL)
            OR (amt IS NULL AND f[4] IS NOT NULL) OR (city_pop IS NULL AND f[9] IS NOT NULL)
            OR (dob IS NULL AND f[11] IS NOT NULL) OR (is_fraud IS NULL AND f[12] IS NOT NULL)
            THEN 'bad_value'
        ELSE 'good' END AS verdict
    FROM (
        SELECT *, {try_parse_integer("f[1]", "BIGINT")} AS txn_id, {try_parse_timestamp("f[2]")} AS ts,
            f[3] AS cc_number, {try_parse_double("f[4]")} AS amt, f[5] AS category, f[6] AS gender,
            f[7] AS city, f[8] AS state, {try_parse_integer("f[9]", "INT")} AS city_pop, f[10] AS job,
            {try_parse_date("f[11]")} AS dob,
            CASE f[12] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_fraud
        FROM {PARSED_CSV_FIELDS}
    )
)"""

JSON_OBJECTS = """(
    SELECT person_id, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS object
    FROM person_files
)"""

PARSED_PEOPLE = f"""(
    SELECT person_id, object ->> 'imie' AS name, object ->> 'adres' AS address,
           object ->> 'data' AS birth_date, object ->> 'nr_telefonu' AS phone,
           object ->> 'miasto' AS city
    FROM {JSON_OBJECTS} WHERE object IS NOT NULL
)"""
