-- Hour-long stretches without a sale per store-day in the week of 2026-03-23 (staff not included).
WITH t AS (SELECT DISTINCT regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store, date, datetime
           FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT is_return),
g AS (SELECT store, date, lag(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS gap_start, datetime AS gap_end FROM t)
SELECT store, date, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_min
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= CAST(3600000000 AS BIGINT)
