-- Quantity and truncated revenue per date, store and raw product name.
SELECT date, store_name AS store, product,
       CAST(SUM(CAST(qty AS DECIMAL(20, 6))) AS DOUBLE) AS qty,
       CAST(trunc(SUM(CAST(revenue AS DECIMAL(20, 6)))) AS BIGINT) AS revenue
FROM txn_lines WHERE product IS NOT NULL
GROUP BY ALL
