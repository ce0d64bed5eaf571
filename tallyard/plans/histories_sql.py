"""DuckDB SQL equivalents of the queries in ``plans.histories``."""

CARD_SPENDING_VELOCITY = """
SELECT txn_id, count(*) OVER day AS count_1d,
       round(coalesce(sum(amt) OVER day, 0), 2)::DOUBLE AS amt_1d, count(*) OVER month AS count_30d,
       round(coalesce(sum(amt) OVER month, 0), 2)::DOUBLE AS amt_30d,
       (micros - max(micros) OVER ever) / 1e6 AS idle_seconds
FROM (SELECT DISTINCT txn_id, cc_number, epoch_us(ts) AS micros, amt::DECIMAL(38, 8) AS amt
      FROM card_transactions WHERE cc_number IS NOT NULL AND ts IS NOT NULL)
WINDOW card AS (PARTITION BY cc_number ORDER BY micros),
       day AS (card RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       month AS (card RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING),
       ever AS (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CARDHOLDER_PLACE_HISTORY = """
WITH placed AS (
    SELECT DISTINCT txn_id, cc_number, ts, state, city,
           [lower(trim(state, ' ')), lower(trim(city, ' '))] AS place
    FROM card_transactions
    WHERE cc_number IS NOT NULL AND ts IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL),
moves AS (
    SELECT *, row_number() OVER card AS turn, count(*) OVER (PARTITION BY cc_number) AS turns
    FROM placed WINDOW card AS (PARTITION BY cc_number ORDER BY ts, txn_id)
    QUALIFY place IS DISTINCT FROM lag(place) OVER card)
SELECT cc_number, row_number() OVER card AS stay_number, state, city, ts AS valid_from,
       lead(ts) OVER card AS valid_to, coalesce(lead(turn) OVER card, turns + 1) - turn AS txn_count
FROM moves WINDOW card AS (PARTITION BY cc_number ORDER BY turn)
"""

FEED_LATENESS = """
WITH records AS (
    SELECT DISTINCT 'card_transactions' AS feed, txn_id AS id, ts FROM card_transactions
    UNION ALL SELECT 'roadworks', work_id, start_time FROM roadworks),
timed AS (
    SELECT feed,
           (epoch_us(max(ts) OVER (PARTITION BY feed ORDER BY id)) - epoch_us(ts)) / 1e6 AS late
    FROM records WHERE ts IS NOT NULL)
SELECT feed, wait::BIGINT AS wait_seconds, count(late) AS record_count,
       count(*) FILTER (late > wait) AS late_count,
       late_count / nullif(record_count, 0) AS late_share, max(late) AS max_late_seconds
FROM (SELECT feed, unnest([0, 60, 3600, 86400, 604800, 2592000]) AS wait
      FROM (VALUES ('card_transactions'), ('roadworks')) feeds(feed))
LEFT JOIN timed USING (feed)
GROUP BY feed, wait
"""
