-- Chain revenue per channel, week of 2026-03-23 against the prior week.
WITH d AS (
  SELECT date, CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                    WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END AS payment_type,
         round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'
  GROUP BY date, store_name, 2),
c AS (SELECT payment_type,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cur,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date <= DATE '2026-03-22'), 0) AS DOUBLE) AS pri
      FROM d GROUP BY 1),
t AS (SELECT SUM(cur) AS tot FROM c)
SELECT payment_type, cur, pri, cur - pri AS diff, CASE WHEN tot > 0 THEN cur / tot * 100 ELSE 0 END AS share,
       CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri
FROM c, t
