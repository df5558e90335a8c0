-- The stored daily table after the legacy backfill: dense POS rows, backfill rows and online padding.
WITH dn AS (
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
),
gp AS (
-- Mapped legacy rows whose store-day has no positive existing daily total.
WITH mapped AS (
  SELECT l.date, COALESCE(a.store, l.store) AS store,
         CASE l.cash WHEN 'cash' THEN 'cash' WHEN 'non-cash' THEN 'card' END AS payment_type,
         CAST(trunc(COALESCE(l.total, 0)) AS BIGINT) AS revenue
  FROM legacy_sales l
  LEFT JOIN (SELECT alias, store FROM store_aliases WHERE kind = 'legacy' AND store IS NOT NULL) a ON l.store = a.alias),
cells AS (
  SELECT date, store_name AS store,
         round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS rev
  FROM txn_lines
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
taken AS (SELECT date, store FROM cells GROUP BY date, store HAVING SUM(rev) > 0)
SELECT m.* FROM mapped m WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.date = m.date AND t.store = m.store)
),
pd AS (
-- Zero online rows for backfilled store-days outside the existing dense daily grid.
WITH mapped AS (
  SELECT l.date, COALESCE(a.store, l.store) AS store
  FROM legacy_sales l
  LEFT JOIN (SELECT alias, store FROM store_aliases WHERE kind = 'legacy' AND store IS NOT NULL) a ON l.store = a.alias),
cells AS (
  SELECT date, store_name AS store, round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS rev
  FROM txn_lines
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
taken AS (SELECT date, store FROM cells GROUP BY date, store HAVING SUM(rev) > 0),
gaps AS (SELECT DISTINCT m.date, m.store FROM mapped m
         WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.date = m.date AND t.store = m.store)),
grid AS (SELECT d.date, s.store FROM (SELECT DISTINCT date FROM txn_lines) d
         CROSS JOIN (SELECT DISTINCT store_name AS store FROM txn_lines) s)
SELECT g.date, g.store, 'online' AS payment_type, CAST(0 AS BIGINT) AS revenue
FROM gaps g WHERE NOT EXISTS (SELECT 1 FROM grid x WHERE x.date = g.date AND x.store = g.store)
)
SELECT * FROM dn UNION ALL SELECT * FROM gp UNION ALL SELECT * FROM pd
