-- Pairs of products with a common in-store order.
WITH names AS (
  SELECT product AS raw, regexp_replace(regexp_replace(
    regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
    '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
    '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS product,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')),
                   '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS plain
  FROM (SELECT DISTINCT product FROM txn_lines WHERE product IS NOT NULL)),
kept AS (SELECT raw, product FROM names WHERE NOT contains(plain, 'списание') AND NOT contains(plain, 'у меня нет тапиоки')
  AND plain NOT IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом',
                    'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда')),
items AS (SELECT DISTINCT store_name, date, order_number, k.product FROM txn_lines t JOIN kept k ON t.product = k.raw
  WHERE NOT online AND transaction_type <> 'Non-Fiscal' AND NOT is_return AND NOT is_topping AND order_number IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_name, date, order_number FROM items)),
singles AS (SELECT product, count(*) AS orders FROM items GROUP BY ALL),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both
  FROM items a JOIN items b USING (store_name, date, order_number) WHERE a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, orders_both, orders_both / n AS support,
       orders_both / a.orders AS a_to_b, orders_both / b.orders AS b_to_a, orders_both * n / (a.orders * b.orders) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b, total
