-- Monday-Thursday against Friday-Sunday revenue per store, week of 2026-03-23 and the prior week.
WITH d AS (
  SELECT date, store_name AS store, round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
s AS (SELECT store,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date >= DATE '2026-03-23' AND isodow(date) <= 4), 0) AS DOUBLE) AS cwd,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date >= DATE '2026-03-23' AND isodow(date) >= 5), 0) AS DOUBLE) AS cwe,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date <= DATE '2026-03-22' AND isodow(date) <= 4), 0) AS DOUBLE) AS pwd,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date <= DATE '2026-03-22' AND isodow(date) >= 5), 0) AS DOUBLE) AS pwe
      FROM d GROUP BY store),
g AS (SELECT *, CASE WHEN pwd > 0 THEN cwd / pwd - 1 ELSE 0 END AS dg, CASE WHEN pwe > 0 THEN cwe / pwe - 1 ELSE 0 END AS eg
      FROM s WHERE NOT (starts_with(store, 'UNKNOWN_') AND cwd = 0 AND cwe = 0))
SELECT store, cwd AS cur_weekday, cwe AS cur_weekend, pwd AS pri_weekday, pwe AS pri_weekend,
       dg * 100 AS weekday_pct, eg * 100 AS weekend_pct,
       CASE WHEN cwd + cwe > 0 THEN cwe / (cwd + cwe) * 100 ELSE 0 END AS weekend_share,
       CASE WHEN dg > 0.05 AND eg > 0.05 THEN 'Full Growth'
            WHEN dg > 0.03 AND eg < -0.05 THEN 'Weekend Drag'
            WHEN dg < -0.05 AND eg > 0.03 THEN 'Weekday Weakness'
            WHEN dg < -0.05 AND eg < -0.05 THEN 'Full Slump'
            ELSE 'Balanced' END AS pattern
FROM g
