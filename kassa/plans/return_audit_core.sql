-- Each refund with the latest earlier sale of its receipt number.
WITH orders AS (SELECT store_name, order_number, datetime, is_return, sum(CAST(revenue AS DECIMAL(20, 6))) AS revenue
                FROM txn_lines GROUP BY ALL)
SELECT r.store_name, r.order_number, r.datetime AS returned_at, CAST(-r.revenue AS DOUBLE) AS refund,
       s.datetime AS sale_at, CAST(s.revenue AS DOUBLE) AS sale_revenue,
       CASE WHEN s.datetime IS NULL THEN 'no sale' WHEN round(-r.revenue, 2) > round(s.revenue, 2) THEN 'above sale'
            ELSE 'matched' END AS status
FROM (FROM orders WHERE is_return) r ASOF LEFT JOIN (FROM orders WHERE NOT is_return) s
  ON r.store_name = s.store_name AND r.order_number = s.order_number AND r.datetime > s.datetime
