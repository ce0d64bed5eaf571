"""DuckDB queries for the parts of the corpus reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents),
places AS MATERIALIZED (
    SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS whole
    FROM places
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT number, word, place, whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows),
kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING)),
rests AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY number)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (number)
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words FROM benchmark),
patterns AS MATERIALIZED (
    SELECT DISTINCT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
windows AS (
    SELECT number, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM patterns)) AS size FROM texts)),
hit_words AS (
    SELECT number, item, unnest(range(place, place + size)) AS place
    FROM windows JOIN patterns USING (size, phrase)),
hits AS (
    SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (number)
"""
