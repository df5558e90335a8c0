-- Lines of the weeks of 2026-03-16 and 2026-03-23 with hierarchy attributes by the weekly lookup name,
-- keyword fallback for names the hierarchy lacks.
WITH l AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS low
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'),
k AS (SELECT * FROM l WHERE NOT COALESCE(contains(low, 'списание') OR contains(low, 'у меня нет тапиоки')
      OR low IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом', 'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'), false)),
dk AS (SELECT product_ru AS product, category, subcategory, product AS product_en, variant,
         COALESCE(featured, 0) AS featured, regexp_replace(regexp_replace(regexp_replace(product_ru, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS hkey
       FROM product_map WHERE status = 'mapped'),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hkey ORDER BY CASE WHEN product = hkey THEN 0 ELSE 1 END,
        category NULLS LAST, subcategory NULLS LAST, product_en NULLS LAST, product NULLS LAST) AS rn FROM dk) WHERE rn = 1),
j AS (SELECT k.*, h.category AS hc, h.subcategory AS hs, h.product_en AS he, h.variant AS hv, h.featured AS hf,
        (h.category IS NULL OR h.category = 'Uncategorised') AS fb,
        CASE
          WHEN regexp_matches(lower(k.lookup), 'тапиок|джус болл|топпинг|пенк|желе|сироп|молоко|кусочк|добавк') THEN 1
          WHEN regexp_matches(lower(k.lookup), 'чай|ти|лимонад|коктейль|кофе|латте|раф|капучино|бамбл|фраппучино|мокка|американо') THEN 2
          WHEN regexp_matches(lower(k.lookup), 'блинчик|корн дог|корн-дог|сосис|сыр|сендвич') THEN 3
          WHEN regexp_matches(lower(k.lookup), 'моти|печень|чизкейк|торт|макарон') THEN 4
          ELSE 5 END AS r
      FROM k LEFT JOIN h ON h.hkey = k.lookup),
c AS (SELECT *,
        CASE WHEN product IS NULL THEN 'Other' WHEN fb THEN
          ['Toppings & Modifiers', 'Drink', 'Food', 'Dessert', 'Other'][r] ELSE hc END AS category,
        CASE WHEN product IS NULL THEN 'Miscellaneous' WHEN fb THEN
          ['Add-ons', 'Other Drinks', 'Snacks', 'Sweets', 'Miscellaneous'][r] ELSE hs END AS subcategory,
        CASE WHEN product IS NULL THEN NULL WHEN fb THEN lookup ELSE he END AS product_en
      FROM j),
e AS (SELECT datetime, date, order_number, store_name, product, is_return, is_topping, qty, revenue, lookup,
        category, subcategory, product_en,
        CASE WHEN product <> lookup AND COALESCE(hv, '') = '' THEN 'no balls' ELSE COALESCE(hv, '') END AS variant,
        CAST(COALESCE(hf, 0) AS INTEGER) AS featured,
        CASE WHEN lookup IS NULL OR product_en IS NULL THEN NULL WHEN lookup = product_en THEN lookup
             ELSE lookup || ' / ' || product_en END AS display
      FROM c)
SELECT * FROM e
