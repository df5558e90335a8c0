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
