-- Per known store, this week's revenue per channel seen this week, with share of the store.
WITH d AS (
  SELECT date, store_name AS store,
         CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
              WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END AS payment_type,
         round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29' GROUP BY ALL),
ch AS (SELECT DISTINCT payment_type FROM d WHERE date >= DATE '2026-03-23'),
st AS (SELECT store, CAST(COALESCE(SUM(revenue) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS tot
       FROM d GROUP BY store HAVING NOT starts_with(store, 'UNKNOWN_') AND SUM(revenue) <> 0),
cell AS (SELECT store, payment_type, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM d WHERE date >= DATE '2026-03-23' GROUP BY ALL)
SELECT st.store, ch.payment_type, COALESCE(cell.revenue, 0) AS revenue,
       CASE WHEN st.tot > 0 THEN COALESCE(cell.revenue, 0) / st.tot * 100 ELSE 0 END AS share
FROM st CROSS JOIN ch LEFT JOIN cell ON cell.store = st.store AND cell.payment_type = ch.payment_type
