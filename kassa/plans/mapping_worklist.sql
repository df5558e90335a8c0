-- Catalogue rows with blank mapping columns and a likely-sub-product flag.
SELECT '' AS category, '' AS subcategory, '' AS product_mapped, '' AS subproduct, product, is_topping,
       (contains(lower(product), 'без шариков') OR contains(lower(product), 'no balls')
        OR contains(lower(product), 'без топпинга') OR regexp_matches(product, '(?s)\(.*\)')) AS likely_subproduct,
       CAST(SUM(CAST(qty AS DECIMAL(20, 6))) AS DOUBLE) AS total_qty,
       CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS total_revenue,
       COUNT(order_number) AS times_sold
FROM txn_lines WHERE product IS NOT NULL
GROUP BY product, is_topping
