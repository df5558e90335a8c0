-- In-store orders, net revenue and average ticket per store and for the chain, 2026-03-23..29.
WITH k AS (SELECT * FROM txn_lines
           WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT online AND transaction_type <> 'Non-Fiscal'),
s AS (SELECT store_name AS store, COUNT(DISTINCT CASE WHEN NOT is_return THEN order_number END) AS orders,
             SUM(CAST(revenue AS DECIMAL(20, 6))) AS rev FROM k GROUP BY 1),
u AS (SELECT store, orders, rev FROM s UNION ALL SELECT NULL, SUM(orders), SUM(rev) FROM s)
SELECT store, CAST(orders AS BIGINT) AS orders, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN orders > 0 THEN CAST(rev AS DOUBLE) / orders ELSE 0.0 END AS avg_ticket
FROM u
