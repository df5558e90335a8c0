-- Store-days of the week of 2026-03-23 below half of the store's mean baseline trading day (staff not included).
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store
           FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29' AND NOT is_return),
dd AS (SELECT store, date, SUM(CAST(revenue AS DECIMAL(20, 6))) AS rev FROM l GROUP BY 1, 2),
anyb AS (SELECT COUNT(*) FILTER (WHERE date <= DATE '2026-03-22') > 0 AS has_base FROM dd),
b AS (SELECT store, CASE WHEN (SELECT has_base FROM anyb)
                         THEN avg(CAST(rev AS DOUBLE)) FILTER (WHERE date <= DATE '2026-03-22')
                         ELSE avg(CAST(rev AS DOUBLE)) FILTER (WHERE date >= DATE '2026-03-23') END AS baseline
      FROM dd GROUP BY store)
SELECT dd.store, dd.date, CAST(dd.rev AS DOUBLE) AS revenue, b.baseline,
       round_even(CAST(dd.rev AS DOUBLE) / b.baseline * 100, 1) AS pct_of_baseline
FROM dd JOIN b USING (store)
WHERE dd.date >= DATE '2026-03-23' AND CAST(dd.rev AS DOUBLE) > 500 AND CAST(dd.rev AS DOUBLE) < 0.5 * b.baseline
