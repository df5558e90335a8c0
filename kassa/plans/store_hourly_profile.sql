-- Orders, revenue and days with a line per store and hour of day.
SELECT store_name, CAST(hour(datetime) AS INT) AS hour,
       count(DISTINCT order_number) FILTER (NOT is_return) AS orders,
       CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS revenue,
       count(DISTINCT date) AS days
FROM txn_lines
WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND transaction_type <> 'Non-Fiscal'
GROUP BY ALL
