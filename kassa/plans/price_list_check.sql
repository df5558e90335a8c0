-- In-store sales charged at other than a list price, with the nearest list price and the loss.
WITH p AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(product_ru, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS product, CAST(round(CAST(price AS DECIMAL(20, 6)), 0) AS BIGINT) AS price
           FROM product_map WHERE status = 'mapped' AND price IS NOT NULL),
l AS (SELECT store_name, lower(regexp_replace(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS product, date, qty,
             CAST(floor((revenue + discount_amount) / qty + 0.5) AS BIGINT) AS charged
      FROM txn_lines WHERE NOT online AND transaction_type <> 'Non-Fiscal' AND NOT is_return AND qty > 0 AND product IS NOT NULL),
g AS (SELECT store_name, product, charged, COUNT(*) AS lines, MIN(date) AS first_date, MAX(date) AS last_date, SUM(qty) AS qty
      FROM l GROUP BY ALL),
n AS (SELECT g.*, p.price AS list_price, MIN(abs(p.price - charged)) OVER k AS off,
             row_number() OVER (PARTITION BY store_name, g.product, charged ORDER BY abs(p.price - charged), p.price) AS place
      FROM g JOIN p ON g.product = p.product WINDOW k AS (PARTITION BY store_name, g.product, charged))
SELECT store_name, product, charged, list_price, lines, first_date, last_date, CAST((list_price - charged) * qty AS DOUBLE) AS lost
FROM n WHERE place = 1 AND off > 0
