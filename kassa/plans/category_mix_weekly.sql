-- Revenue by category, week of 2026-03-23 against the prior week, over positive non-return lines.
WITH l AS (SELECT *,
    regexp_replace(regexp_replace(
      regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
      '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS low
  FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29' AND NOT is_return AND revenue > 0),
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
        WHEN regexp_matches(lower(lookup), 'тапиок|джус болл|топпинг|пенк|желе|сироп|молоко|кусочк|добавк') THEN 'Toppings & Modifiers'
        WHEN regexp_matches(lower(lookup), 'чай|ти|лимонад|коктейль|кофе|латте|раф|капучино|бамбл|фраппучино|мокка|американо') THEN 'Drink'
        WHEN regexp_matches(lower(lookup), 'блинчик|корн дог|корн-дог|сосис|сыр|сендвич') THEN 'Food'
        WHEN regexp_matches(lower(lookup), 'моти|печень|чизкейк|торт|макарон') THEN 'Dessert'
        ELSE 'Other' END AS category FROM j),
g AS (SELECT category,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cur,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-03-22'), 0) AS DOUBLE) AS pri,
        CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cur_qty
      FROM c GROUP BY 1 HAVING cur > 0 OR pri > 0),
t AS (SELECT SUM(cur) AS tot FROM g)
SELECT category, cur, pri, cur_qty, cur - pri AS diff, CASE WHEN tot > 0 THEN cur / tot * 100 ELSE 0 END AS share,
       CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri
FROM g, t
