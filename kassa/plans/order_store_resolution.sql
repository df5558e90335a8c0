-- Kept orders counted per first-payment terminal and resolved store.
WITH p AS (SELECT DISTINCT ON (page_id) * FROM order_pages),
o AS (SELECT unnest(orders) AS o FROM p WHERE orders IS NOT NULL),
k AS (SELECT CASE WHEN o.Payments[1].KKTNumber IS NULL OR o.Payments[1].KKTNumber = '' THEN 'Non-Fiscal'
                  ELSE o.Payments[1].KKTNumber END AS rnm
      FROM o WHERE NOT COALESCE(o.Deleted, false) AND COALESCE(len(o.SaleNomenclatures), 0) > 0)
SELECT k.rnm, COALESCE(t.store, 'UNKNOWN_' || right(k.rnm, 4)) AS store_name, COUNT(*) AS orders
FROM k LEFT JOIN (SELECT rnm, store FROM terminals WHERE in_config) t ON t.rnm = k.rnm
GROUP BY ALL
