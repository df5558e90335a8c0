-- Whole-chain in-store basket for the week of 2026-03-23 and the prior week.
WITH k AS (SELECT * FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'
           AND NOT online AND transaction_type <> 'Non-Fiscal'),
s AS (SELECT
        COUNT(DISTINCT (store_name, order_number)) FILTER (WHERE NOT is_return AND order_number IS NOT NULL AND date >= DATE '2026-03-23') AS co,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23') AS DOUBLE) AS cr,
        COUNT(DISTINCT (store_name, order_number)) FILTER (WHERE NOT is_return AND order_number IS NOT NULL AND date <= DATE '2026-03-22') AS po,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-03-22') AS DOUBLE) AS pr
      FROM k),
b AS (SELECT co, CASE WHEN co > 0 THEN COALESCE(cr, 0) / co END AS cb, po, CASE WHEN po > 0 THEN COALESCE(pr, 0) / po END AS pb FROM s)
SELECT co AS cur_orders, cb AS cur_basket, po AS pri_orders, pb AS pri_basket,
       CASE WHEN pb <> 0 THEN (cb - pb) / pb * 100 END AS pct, cb - pb AS diff
FROM b
