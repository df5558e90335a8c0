-- Drink orders per store with food or dessert, a topping, or two drinks, week of 2026-03-23.
WITH l AS (SELECT *,
    regexp_replace(regexp_replace(
      regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
      '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS low
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT online
    AND transaction_type <> 'Non-Fiscal' AND NOT is_return AND order_number IS NOT NULL),
k AS (SELECT * FROM l WHERE NOT COALESCE(contains(low, 'списание') OR contains(low, 'у меня нет тапиоки')
      OR low IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом', 'соус кетчуп',
                 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'), false)),
dk AS (SELECT product_ru AS product, category, subcategory, product AS product_en,
         regexp_replace(regexp_replace(
           regexp_replace(product_ru, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
           '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
           '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS hkey
       FROM product_map WHERE status = 'mapped'),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hkey ORDER BY CASE WHEN product = hkey THEN 0 ELSE 1 END,
        category NULLS LAST, subcategory NULLS LAST, product_en NULLS LAST, product NULLS LAST) AS rn FROM dk) WHERE rn = 1),
j AS (SELECT k.*, h.category AS hc FROM k LEFT JOIN h ON h.hkey = k.lookup),
c AS (SELECT *, CASE
        WHEN product IS NULL THEN 'Other'
        WHEN hc IS NOT NULL AND hc <> 'Uncategorised' THEN hc
        WHEN regexp_matches(lower(lookup), 'тапиок|джус болл|топпинг|пенк|желе|сироп|молоко|кусочк') THEN 'Toppings & Modifiers'
        WHEN regexp_matches(lower(lookup), 'чай|ти|лимонад|коктейль|кофе|латте|раф|капучино|бамбл|фраппучино|мокка|американо') THEN 'Drink'
        WHEN regexp_matches(lower(lookup), 'блинчик|корн дог|корн-дог|сосис|сыр') THEN 'Food'
        WHEN regexp_matches(lower(lookup), 'моти|печень|чизкейк|торт') THEN 'Dessert'
        ELSE 'Other' END AS cat FROM j),
o AS (SELECT store_name, order_number, bool_or(cat = 'Drink') AS has_drink,
             COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE cat = 'Drink'), 0) AS drink_qty,
             bool_or(cat IN ('Food', 'Dessert')) AS has_food, bool_or(cat = 'Toppings & Modifiers') AS has_topping
      FROM c GROUP BY 1, 2)
SELECT store_name AS store, COUNT(*) AS drink_orders,
       COUNT(*) FILTER (WHERE has_food) AS food_orders, COUNT(*) FILTER (WHERE has_food) * 100.0 / COUNT(*) AS food_pct,
       COUNT(*) FILTER (WHERE has_topping) AS topping_orders, COUNT(*) FILTER (WHERE has_topping) * 100.0 / COUNT(*) AS topping_pct,
       COUNT(*) FILTER (WHERE drink_qty >= 2) AS multi_orders, COUNT(*) FILTER (WHERE drink_qty >= 2) * 100.0 / COUNT(*) AS multi_pct
FROM o WHERE has_drink GROUP BY 1
