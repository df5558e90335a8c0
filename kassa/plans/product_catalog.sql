-- All-time totals per raw product name and modifier flag.
SELECT product, is_topping,
       CAST(SUM(CAST(qty AS DECIMAL(20, 6))) AS DOUBLE) AS total_qty,
       CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS total_revenue,
       COUNT(order_number) AS times_sold
FROM txn_lines WHERE product IS NOT NULL
GROUP BY ALL
