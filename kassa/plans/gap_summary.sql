-- Modifier gaps of 2026-03-16..29 summarised per store and overall.
WITH g AS (
-- Gaps of 60+ minutes between tapioca-portion modifier sales per store-day, 2026-03-16..29,
-- with the revenue strictly inside each gap taken by a plain range join.
WITH l AS (SELECT * FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29' AND NOT is_return),
m AS (SELECT DISTINCT store_name, date, datetime FROM l
      WHERE is_topping AND qty > 0 AND regexp_matches(product, '(?i)Порция тапиоки')),
g AS (SELECT store_name, date, lag(datetime) OVER (PARTITION BY store_name, date ORDER BY datetime) AS gap_start,
             datetime AS gap_end FROM m),
k AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS us FROM g
      WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= CAST(3600000000 AS BIGINT))
SELECT k.store_name AS store, k.date, k.gap_start, k.gap_end,
       CAST(round_even(k.us / 60000000.0, 0) AS BIGINT) AS gap_minutes,
       CAST(round_even(COALESCE(SUM(CAST(l.revenue AS DECIMAL(20, 6))), 0), 0) AS BIGINT) AS revenue_during_gap
FROM k LEFT JOIN l ON l.store_name = k.store_name AND l.datetime > k.gap_start AND l.datetime < k.gap_end
GROUP BY ALL
)
SELECT store, COUNT(*) AS gaps, round_even(avg(gap_minutes), 1) AS avg_minutes, max(gap_minutes) AS max_minutes,
       round_even(CAST(SUM(revenue_during_gap) AS DOUBLE), 1) AS total_revenue, round_even(avg(revenue_during_gap), 1) AS avg_revenue,
       CAST(1 AS BIGINT) AS n_stores
FROM g GROUP BY store
UNION ALL
SELECT NULL, COUNT(*), round_even(avg(gap_minutes), 1), max(gap_minutes), round_even(CAST(SUM(revenue_during_gap) AS DOUBLE), 1),
       round_even(avg(revenue_during_gap), 1), COUNT(DISTINCT store)
FROM g
