-- First and last date and row count of the backfill per store.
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
taken AS (SELECT date, store FROM cells GROUP BY date, store HAVING SUM(rev) > 0)
SELECT store, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows
FROM mapped m WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.date = m.date AND t.store = m.store)
GROUP BY store
