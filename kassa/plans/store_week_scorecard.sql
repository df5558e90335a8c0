-- One row per store of the week's matrix with driver, basket, food attach and upsell gap.
WITH m AS (
-- Week of 2026-03-23 per store against prior week and four-week baseline, with trend status.
WITH d AS (
  SELECT date, store_name AS store, round_even(SUM(CAST(revenue AS DECIMAL(20, 6))), 0) AS revenue
  FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29'
  GROUP BY date, store_name,
           CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
                WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END),
s AS (SELECT store,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'), 0) AS DOUBLE) AS cur,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22'), 0) AS DOUBLE) AS pri,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-22'), 0) AS DOUBLE) / 4 AS base,
        bool_or(date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29') AS w
      FROM d GROUP BY store),
k AS (SELECT * FROM s WHERE w AND NOT (starts_with(store, 'UNKNOWN_') AND cur = 0 AND pri = 0)),
t AS (SELECT SUM(cur) AS tot FROM k),
g AS (SELECT k.*, t.tot, CASE WHEN pri > 0 THEN cur / pri - 1 ELSE 0 END AS wg,
             CASE WHEN base <> 0 THEN cur / base - 1 END AS vg FROM k, t)
SELECT store, cur, pri, base, cur - pri AS diff,
       CASE WHEN tot > 0 THEN cur / tot * 100 ELSE 0 END AS share,
       CASE WHEN pri <> 0 THEN (cur - pri) / pri * 100 END AS pct_pri,
       CASE WHEN base <> 0 THEN (cur - base) / base * 100 END AS pct_base,
       CASE WHEN cur < 1000 THEN 'Inactive'
            WHEN base <= 0 THEN 'New / Baseline'
            WHEN vg >= 0.05 AND wg >= 0 THEN 'Breakout'
            WHEN wg >= 0.05 AND vg < -0.05 THEN 'Rebound'
            WHEN vg <= -0.05 AND wg <= 0 THEN 'Underperforming'
            WHEN vg <= -0.10 THEN 'Action Needed'
            WHEN wg < 0 AND vg >= 0.03 THEN 'Normalizing'
            WHEN abs(vg) <= 0.05 THEN 'Core'
            WHEN vg > 0 THEN 'Solid'
            ELSE 'Stable' END AS status
FROM g
),
dr AS (
-- Order-count and ticket growth per store, week of 2026-03-23, with the driver label.
WITH k AS (SELECT * FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'
           AND NOT online AND transaction_type <> 'Non-Fiscal'),
s AS (SELECT store_name AS store,
        COUNT(DISTINCT order_number) FILTER (WHERE NOT is_return AND date >= DATE '2026-03-23') AS co,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23'), 0) AS DOUBLE) AS cr,
        COUNT(DISTINCT order_number) FILTER (WHERE NOT is_return AND date <= DATE '2026-03-22') AS po,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-03-22'), 0) AS DOUBLE) AS pr
      FROM k GROUP BY 1),
t AS (SELECT store, co, po, CASE WHEN co > 0 THEN cr / co ELSE 0 END AS ct, CASE WHEN po > 0 THEN pr / po ELSE 0 END AS pt
      FROM s WHERE NOT (starts_with(store, 'UNKNOWN_') AND co = 0)),
g AS (SELECT *, CASE WHEN po > 0 THEN co / po - 1 ELSE 0 END AS o, CASE WHEN pt > 0 THEN ct / pt - 1 ELSE 0 END AS tk FROM t)
SELECT store, co AS cur_orders, po AS pri_orders, ct AS cur_ticket, pt AS pri_ticket, o * 100 AS order_pct, tk * 100 AS ticket_pct,
       CASE WHEN o > 0.05 AND tk > 0.03 THEN 'Traffic & Ticket'
            WHEN o >= tk AND o > 0 THEN 'Traffic'
            WHEN tk > o AND tk > 0 THEN 'Ticket'
            WHEN o < -0.05 AND tk < -0.05 THEN 'Traffic & Ticket Slump'
            WHEN o <= tk THEN 'Traffic Slump'
            ELSE 'Ticket Drop' END AS driver
FROM g
),
bk AS (
-- In-store basket per store for the week of 2026-03-23 and the prior week.
WITH k AS (SELECT * FROM txn_lines WHERE date BETWEEN DATE '2026-03-16' AND DATE '2026-03-29'
           AND NOT online AND transaction_type <> 'Non-Fiscal'),
s AS (SELECT store_name AS store,
        COUNT(DISTINCT order_number) FILTER (WHERE NOT is_return AND date >= DATE '2026-03-23') AS co,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date >= DATE '2026-03-23') AS DOUBLE) AS cr,
        COUNT(DISTINCT order_number) FILTER (WHERE NOT is_return AND date <= DATE '2026-03-22') AS po,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE date <= DATE '2026-03-22') AS DOUBLE) AS pr
      FROM k GROUP BY 1),
b AS (SELECT store, co, CASE WHEN co > 0 THEN COALESCE(cr, 0) / co END AS cb,
             po, CASE WHEN po > 0 THEN COALESCE(pr, 0) / po END AS pb
      FROM s WHERE NOT (starts_with(store, 'UNKNOWN_') AND co = 0 AND po = 0))
SELECT store, co AS cur_orders, cb AS cur_basket, po AS pri_orders, pb AS pri_basket,
       CASE WHEN pb <> 0 THEN (cb - pb) / pb * 100 END AS pct, cb - pb AS diff
FROM b
),
ug AS (
-- Revenue missed per store, 2026-03-23..29, by food attach below the upper quartile of stores with 30+ drink orders.
WITH o AS (
-- In-store sale orders of 2026-03-23..29 described by drink, food/dessert and topping content.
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
o AS (SELECT store_name, order_number, COALESCE(bool_or(cat = 'Drink'), false) AS has_drink,
             CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE cat = 'Drink'), 0) AS DOUBLE) AS drink_qty,
             COALESCE(bool_or(cat IN ('Food', 'Dessert')), false) AS has_food_dessert,
             COALESCE(bool_or(cat = 'Toppings & Modifiers'), false) AS has_topping,
             CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE cat IN ('Food', 'Dessert')), 0) AS DOUBLE) AS food_rev,
             CAST(COALESCE(SUM(CAST(qty AS DECIMAL(20, 6))) FILTER (WHERE cat IN ('Food', 'Dessert')), 0) AS DOUBLE) AS food_qty
      FROM c GROUP BY 1, 2)
SELECT * FROM o
),
r AS (SELECT store_name AS store, COUNT(*) AS drink_orders, COUNT(*) FILTER (WHERE has_food_dessert) * 100.0 / COUNT(*) AS food_pct
      FROM o WHERE has_drink GROUP BY 1),
b AS (SELECT CASE WHEN COUNT(*) FILTER (WHERE drink_orders >= 30) >= 2
                  THEN quantile_cont(food_pct, 0.75) FILTER (WHERE drink_orders >= 30) ELSE max(food_pct) END AS benchmark FROM r),
p AS (SELECT CASE WHEN SUM(food_qty) <> 0 THEN SUM(food_rev) / SUM(food_qty) ELSE 180.0 END AS price FROM o)
SELECT store, drink_orders, food_pct, benchmark, price,
       greatest(0.0, (benchmark - food_pct) / 100 * drink_orders * price) AS gap
FROM r, b, p
)
SELECT m.store, m.cur, m.pct_pri, m.status, dr.cur_orders, dr.driver, bk.cur_basket, ug.food_pct, ug.gap
FROM m LEFT JOIN dr USING (store) LEFT JOIN bk USING (store) LEFT JOIN ug USING (store)
