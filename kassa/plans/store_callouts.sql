-- Growth and action call-outs from the store matrix of the week of 2026-03-23.
WITH m AS (
-- Week of 2026-03-23 per store against prior week and four-week baseline, with trend status.
WITH d AS (
  SELECT date, store_name AS store, round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29'
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
s AS (SELECT store,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'), 0) AS DOUBLE) AS cur,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22'), 0) AS DOUBLE) AS pri,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-22'), 0) AS DOUBLE) / 4 AS base,
        bool_or(date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29') AS w
      FROM d GROUP BY store),
k AS (SELECT * FROM s WHERE w AND NOT (starts_with(store, 'UNKNOWN_') AND cur = 0 AND pri = 0)),
t AS (SELECT SUM(cur) AS tot FROM k),
g AS (SELECT k.*, t.tot, CASE WHEN pri > 0 THEN cur / pri - 1 ELSE 0 END AS wg,
             CASE WHEN base <> 0 THEN cur / base - 1 END AS vg FROM k, t)
SELECT store, cur, pri, base, cur - pri AS diff,
       CASE WHEN tot > 0 THEN cur / tot * 100 ELSE 0 END AS share,
       CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri,
       CASE WHEN base <> 0 THEN (cur - base) / base * 100 END AS pct_base,
       CASE WHEN cur < 1000 THEN 'Inactive'
            WHEN base <= 0 THEN 'New / Baseline'
            WHEN vg >= 0.05 AND wg >= 0 THEN 'Breakout'
            WHEN wg >= 0.05 AND vg < -0.05 THEN 'Rebound'
            WHEN vg <= -0.05 AND wg <= 0 THEN 'Underperforming'
            WHEN vg <= -0.10 THEN 'Action Needed'
            WHEN wg < 0 AND vg >= 0.03 THEN 'Normalizing'
            WHEN abs(vg) <= 0.05 THEN 'Core'
            WHEN vg > 0 THEN 'Solid'
            ELSE 'Stable' END AS status
FROM g
),
g AS (SELECT 'growth' AS kind, CAST(row_number() OVER (ORDER BY cur DESC, store) AS INTEGER) AS rank, store, cur, pri, pct_pri, status
      FROM m WHERE diff > 0),
a AS (SELECT 'action' AS kind, CAST(row_number() OVER (ORDER BY cur ASC, store) AS INTEGER) AS rank, store, cur, pri, pct_pri, status
      FROM m WHERE diff < 0 AND status IN ('Underperforming', 'Action Needed'))
SELECT * FROM g WHERE rank <= 3 UNION ALL SELECT * FROM a
