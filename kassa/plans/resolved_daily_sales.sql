-- Daily revenue and distinct orders per resolved store, without returns or modifiers.
WITH names AS (SELECT right(rnm, 4) AS suffix, MIN(store) AS name FROM terminals WHERE NOT in_config GROUP BY 1),
l AS (SELECT t.date, t.order_number, t.revenue,
             CASE WHEN contains(t.store_name, 'UNKNOWN') AND n.name IS NOT NULL THEN n.name ELSE t.store_name END AS store
      FROM txn_lines t LEFT JOIN names n ON right(t.rnm, 4) = n.suffix
      WHERE NOT t.is_return AND NOT t.is_topping)
SELECT date, store, CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS revenue, COUNT(DISTINCT order_number) AS orders
FROM l GROUP BY date, store
