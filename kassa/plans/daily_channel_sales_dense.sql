-- Every observed date x store x channel over all lines; cells without lines are 0.
WITH cells AS (
  SELECT date, store_name AS store,
         CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
              WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END AS payment_type,
         SUM(CAST(revenue AS DECIMAL(20, 6))) AS rev
  FROM txn_lines GROUP BY ALL),
grid AS (
  SELECT d.date, s.store, c.payment_type
  FROM (SELECT DISTINCT date FROM txn_lines) d
  CROSS JOIN (SELECT DISTINCT store_name AS store FROM txn_lines) s
  CROSS JOIN (SELECT unnest(['card', 'cash', 'online', 'other']) AS payment_type) c)
SELECT g.date, g.store, g.payment_type, COALESCE(CAST(round_even(cells.rev, 0) AS BIGINT), 0) AS revenue
FROM grid g LEFT JOIN cells USING (date, store, payment_type)
