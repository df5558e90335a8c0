-- Share of in-store orders with a drink and food or dessert per store, week of 2026-03-23 against the prior week.
WITH o AS (
WITH l AS (SELECT *,
    regexp_replace(regexp_replace(
      regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
      '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS low
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29' AND NOT online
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
o AS (SELECT date >= DATE '2026-03-23' AS is_cur, store_name, order_number, COALESCE(bool_or(cat = 'Drink'), false) AS has_drink,
             CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE cat = 'Drink'), 0) AS DOUBLE) AS drink_qty,
             COALESCE(bool_or(cat IN ('Food', 'Dessert')), false) AS has_food_dessert,
             COALESCE(bool_or(cat = 'Toppings & Modifiers'), false) AS has_topping,
             CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE cat IN ('Food', 'Dessert')), 0) AS DOUBLE) AS food_rev,
             CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE cat IN ('Food', 'Dessert')), 0) AS DOUBLE) AS food_qty
      FROM c GROUP BY 1, 2, 3)
SELECT * FROM o
),
cur AS (SELECT store_name AS store, COUNT(*) AS orders, COUNT(*) FILTER (WHERE has_drink AND has_food_dessert) AS addon
        FROM o WHERE is_cur GROUP BY 1),
pri AS (SELECT store_name AS store, COUNT(*) AS n, COUNT(*) FILTER (WHERE has_drink AND has_food_dessert) AS addon
        FROM o WHERE NOT is_cur GROUP BY 1),
jj AS (SELECT cur.store, cur.orders, cur.addon AS addon_orders, cur.addon * 100.0 / cur.orders AS addon_pct,
             CASE WHEN pri.n > 0 THEN pri.addon * 100.0 / pri.n ELSE 0.0 END AS pri_addon_pct
      FROM cur LEFT JOIN pri USING (store))
SELECT *, CASE WHEN pri_addon_pct <> 0 THEN (addon_pct - pri_addon_pct) / pri_addon_pct * 100 END AS change FROM jj
