-- Spreadsheet against till revenue per store-day while both were kept.
WITH bounds AS (SELECT (SELECT min(date) FROM txn_lines) AS first, (SELECT max(date) FROM legacy_sales) AS last),
names AS (SELECT alias, store FROM store_aliases WHERE kind = 'legacy' AND store IS NOT NULL),
old AS (SELECT l.date, coalesce(a.store, l.store) AS store, CAST(sum(CAST(trunc(coalesce(l.total, 0)) AS BIGINT)) AS BIGINT) AS legacy
        FROM legacy_sales l LEFT JOIN names a ON l.store = a.alias, bounds WHERE l.date BETWEEN first AND last GROUP BY ALL),
cells AS (SELECT date, store_name AS store, CASE WHEN online THEN 'online' WHEN transaction_type IN ('Cash', 'Card')
                 THEN transaction_type ELSE 'other' END AS channel, round_even(sum(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
          FROM txn_lines, bounds WHERE date BETWEEN first AND last GROUP BY ALL),
new AS (SELECT date, store, CAST(sum(revenue) AS BIGINT) AS pos FROM cells GROUP BY ALL)
SELECT date, store, legacy, pos, coalesce(pos, 0) - coalesce(legacy, 0) AS diff,
       CASE WHEN pos IS NULL THEN 'legacy only' WHEN legacy IS NULL THEN 'pos only' ELSE 'both' END AS state
FROM old FULL JOIN new USING (date, store)
