-- Legacy spreadsheet rows with mapped store names, normalised tender and truncated revenue.
SELECT l.date, COALESCE(a.store, l.store) AS store,
       CASE l.cash WHEN 'cash' THEN 'cash' WHEN 'non-cash' THEN 'card' END AS payment_type,
       CAST(trunc(COALESCE(l.total, 0)) AS BIGINT) AS revenue
FROM legacy_sales l
LEFT JOIN (SELECT alias, store FROM store_aliases WHERE kind = 'legacy' AND store IS NOT NULL) a ON l.store = a.alias
