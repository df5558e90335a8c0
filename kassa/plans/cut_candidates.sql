-- Small unfeatured products of February 2026 that shrank 30% or more or have no prior sales.
WITH p AS (
-- Per product, February 2026 against January: revenue, weekly average, share of subcategory, growth.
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
      FROM c),
wk AS (SELECT GREATEST(COUNT(DISTINCT weekofyear(date)), 1) AS weeks FROM txn_lines
       WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'),
cur AS (SELECT category, subcategory, featured, product_en, display,
          CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS cur, CAST(SUM(CAST(qty AS DECIMAL(20, 6))) AS DOUBLE) AS cur_qty
        FROM e WHERE date >= DATE '2026-02-01' GROUP BY ALL),
pri AS (SELECT product_en AS p_en, CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS pri
        FROM e WHERE date <= DATE '2026-01-31' GROUP BY 1),
t AS (SELECT CASE WHEN cur.cur IS NULL THEN 'Uncategorised' ELSE category END AS category,
             CASE WHEN cur.cur IS NULL THEN 'Uncategorised' ELSE subcategory END AS subcategory,
             CASE WHEN cur.cur IS NULL THEN 0 ELSE featured END AS featured,
             CASE WHEN cur.cur IS NULL THEN p_en ELSE product_en END AS product_en,
             CASE WHEN cur.cur IS NULL THEN p_en ELSE display END AS display,
             COALESCE(cur.cur, 0) AS cur, COALESCE(cur_qty, 0) AS cur_qty, COALESCE(pri.pri, 0) AS pri
      FROM cur FULL OUTER JOIN pri ON cur.product_en IS NOT DISTINCT FROM pri.p_en),
kp AS (SELECT * FROM t WHERE cur > 0 OR pri > 0)
SELECT category, subcategory, CAST(featured AS INTEGER) AS featured, product_en, display, cur, cur_qty, pri,
       cur / wk.weeks AS weekly_avg,
       CASE WHEN SUM(cur) OVER (PARTITION BY category, subcategory) <> 0
            THEN cur / SUM(cur) OVER (PARTITION BY category, subcategory) * 100 END AS pct_subcategory,
       CASE WHEN pri > 0 THEN (cur - pri) / pri END AS mom
FROM kp, wk
)
SELECT category, subcategory, product_en, display, cur, pri, mom
FROM p WHERE featured = 0 AND cur <= 1500 AND (mom IS NULL OR mom <= -0.30)
