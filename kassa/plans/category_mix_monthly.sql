-- Revenue by category, February 2026 against January 2026.
WITH e AS (
-- Non-return lines of January and February 2026 with hierarchy attributes by raw name.
WITH l AS (SELECT *, regexp_replace(regexp_replace(product, '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup, regexp_replace(lower(product), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS m
  FROM txn_lines WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28' AND NOT is_return),
k AS (SELECT * FROM l WHERE NOT COALESCE(starts_with(m, 'списание') OR starts_with(m, 'у меня нет тапиоки')
      OR m IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом', 'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'), false)),
h AS (SELECT * FROM (SELECT product_ru AS product, category, subcategory, product AS product_en, variant,
        COALESCE(featured, 0) AS featured,
        row_number() OVER (PARTITION BY product_ru ORDER BY category NULLS LAST, subcategory NULLS LAST,
                           product NULLS LAST) AS rn
        FROM product_map WHERE status = 'mapped') WHERE rn = 1),
j AS (SELECT k.*, h.product AS hk, h.category AS hc, h.subcategory AS hs, h.product_en AS he, h.variant AS hv,
        h.featured AS hf FROM k LEFT JOIN h ON h.product = k.lookup),
c AS (SELECT *, CASE WHEN hk IS NOT NULL THEN hc ELSE 'Uncategorised' END AS category,
        CASE WHEN hk IS NOT NULL THEN hs ELSE 'Uncategorised' END AS subcategory,
        CASE WHEN product IS NULL THEN NULL WHEN hk IS NOT NULL THEN he ELSE lookup END AS product_en FROM j),
e AS (SELECT datetime, date, order_number, store_name, product, is_topping, qty, revenue, lookup,
        category, subcategory, product_en,
        CASE WHEN product <> lookup AND COALESCE(hv, '') = '' THEN 'no balls' ELSE COALESCE(hv, '') END AS variant,
        CAST(COALESCE(hf, 0) AS INTEGER) AS featured,
        CASE WHEN lookup IS NULL OR product_en IS NULL THEN NULL WHEN lookup = product_en THEN lookup
             ELSE lookup || ' / ' || product_en END AS display
      FROM c)
SELECT * FROM e
),
g AS (SELECT category,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-02-01'), 0) AS DOUBLE) AS cur,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-01-31'), 0) AS DOUBLE) AS pri,
        CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-02-01'), 0) AS DOUBLE) AS cur_qty
      FROM e GROUP BY ALL HAVING cur > 0 OR pri > 0),
t AS (SELECT SUM(cur) AS tot FROM g)
SELECT category, cur, pri, cur_qty, CASE WHEN tot <> 0 THEN cur / tot * 100 END AS share,
       CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri
FROM g, t
