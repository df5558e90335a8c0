-- Main table of the add-on habit study.
WITH l AS (SELECT *, regexp_replace(
             regexp_replace(product, '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
             '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup
           FROM txn_lines WHERE date >= DATE '2025-10-01' AND NOT online AND transaction_type <> 'Non-Fiscal'
             AND NOT is_return AND order_number IS NOT NULL),
h AS (SELECT * FROM (SELECT product_ru AS product, subcategory,
        row_number() OVER (PARTITION BY product_ru ORDER BY category NULLS LAST, subcategory NULLS LAST, product NULLS LAST) AS rn
        FROM product_map WHERE status = 'mapped') WHERE rn = 1),
o AS (SELECT l.store_name, l.order_number, COALESCE(bool_or(h.subcategory = 'Coffee'), false) AS anchor,
             bool_or(l.is_topping) AS topped
      FROM l LEFT JOIN h ON h.product = l.lookup GROUP BY 1, 2),
s AS (SELECT store_name AS store, COUNT(*) AS all_orders, COUNT(*) FILTER (WHERE anchor) AS anchor_orders,
             COUNT(*) FILTER (WHERE anchor AND NOT topped) AS bare_orders FROM o GROUP BY 1)
SELECT store, all_orders, anchor_orders, bare_orders,
       CASE WHEN anchor_orders <> 0 THEN round_even(bare_orders * 100.0 / anchor_orders, 1) END AS pct_anchor,
       CASE WHEN all_orders <> 0 THEN round_even(bare_orders * 100.0 / all_orders, 1) END AS pct_all
FROM s
