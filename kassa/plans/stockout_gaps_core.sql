-- Tapioca stock-out gaps in the week of 2026-03-23 with revenue strictly inside (staff not included).
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store
           FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT is_return),
m AS (SELECT DISTINCT store, date, datetime FROM l
      WHERE regexp_matches(product, '(?i)тапиок') AND NOT regexp_matches(product, '(?i)не тапиок')
        AND (qty > 0 OR transaction_type = 'Non-Fiscal')),
g AS (SELECT store, date, lag(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS gap_start, datetime AS gap_end FROM m),
k AS (SELECT * FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= CAST(3600000000 AS BIGINT)),
r AS (SELECT k.store, k.date, k.gap_start, k.gap_end, COALESCE(SUM(CAST(l.revenue AS DECIMAL(20, 6))), 0) AS inside
      FROM k LEFT JOIN l ON l.store = k.store AND l.datetime > k.gap_start AND l.datetime < k.gap_end GROUP BY ALL)
SELECT store, date, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_min,
       CAST(round_even(inside, 0) AS BIGINT) AS rev_in_gap
FROM r WHERE inside >= 1000
