-- Chain headline of the week of 2026-03-23: revenue with trend, and orders and ticket rows.
WITH d AS (
  SELECT date, round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29'
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
r AS (SELECT CAST(COALESCE(SUM(revenue) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cur,
             CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22'), 0) AS DOUBLE) AS pri,
             CAST(COALESCE(SUM(revenue) FILTER (WHERE date <= DATE '2026-03-22'), 0) AS DOUBLE) / 4 AS base FROM d),
k AS (SELECT * FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29' AND NOT online AND transaction_type <> 'Non-Fiscal'),
o AS (SELECT
        COUNT(DISTINCT (store_name, order_number)) FILTER (WHERE NOT is_return AND order_number IS NOT NULL AND date >= DATE '2026-03-23') AS co,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cr,
        COUNT(DISTINCT (store_name, order_number)) FILTER (WHERE NOT is_return AND order_number IS NOT NULL AND date <= DATE '2026-03-22') AS po,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-03-22'), 0) AS DOUBLE) AS pr
      FROM k),
t AS (SELECT co, po, CASE WHEN co > 0 THEN cr / co ELSE 0 END AS ct, CASE WHEN po > 0 THEN pr / po ELSE 0 END AS pt FROM o),
w AS (SELECT r.*, CASE WHEN pri > 0 THEN cur / pri - 1 ELSE 0 END AS wg, CASE WHEN base <> 0 THEN cur / base - 1 END AS vg FROM r)
SELECT 'revenue' AS metric, cur, pri, base, CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri,
       CASE WHEN base <> 0 THEN (cur - base) / base * 100 END AS pct_base,
       CASE WHEN cur < 1000 THEN 'Inactive' WHEN base <= 0 THEN 'New / Baseline'
            WHEN vg >= 0.05 AND wg >= 0 THEN 'Breakout' WHEN wg >= 0.05 AND vg < -0.05 THEN 'Rebound'
            WHEN vg <= -0.05 AND wg <= 0 THEN 'Underperforming' WHEN vg <= -0.10 THEN 'Action Needed'
            WHEN wg < 0 AND vg >= 0.03 THEN 'Normalizing' WHEN abs(vg) <= 0.05 THEN 'Core'
            WHEN vg > 0 THEN 'Solid' ELSE 'Stable' END AS status
FROM w
UNION ALL
SELECT 'orders', CAST(co AS DOUBLE), CAST(po AS DOUBLE), NULL, CASE WHEN po <> 0 THEN (co - po) / po * 100 END, NULL,
       CASE WHEN CAST(co AS DOUBLE) / po > (SELECT CASE WHEN pri > 0 THEN cur / pri ELSE 1 END FROM r) THEN 'Traffic-Led' ELSE 'Traffic' END
FROM t WHERE co > 0 AND po > 0
UNION ALL
SELECT 'ticket', ct, pt, NULL, CASE WHEN pt <> 0 THEN (ct - pt) / pt * 100 END, NULL,
       CASE WHEN ct > pt * 1.03 THEN 'Upsell Win' ELSE 'Stable' END
FROM t WHERE co > 0 AND po > 0
