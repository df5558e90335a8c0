-- Store-days of the week of 2026-03-23 whose cash share fell 0.30 or more below the baseline (staff not included).
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store
           FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29' AND NOT is_return),
b AS (SELECT store,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE transaction_type = 'Cash'), 0) AS DOUBLE) AS c,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS t
      FROM l WHERE date <= DATE '2026-03-22' GROUP BY store),
br AS (SELECT store, CASE WHEN t > 0 THEN c / t ELSE 0 END AS baseline FROM b),
dd AS (SELECT store, date,
         CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE transaction_type = 'Cash'), 0) AS DOUBLE) AS cash,
         CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS total
       FROM l WHERE date >= DATE '2026-03-23' GROUP BY 1, 2),
j AS (SELECT dd.*, br.baseline, CASE WHEN total <> 0 THEN cash / total END AS ratio FROM dd JOIN br USING (store))
SELECT store, date, cash, total, ratio, baseline, baseline - ratio AS decline,
       CASE WHEN baseline - ratio >= 0.30 OR cash = 0 THEN 'High Alert' ELSE 'Notice' END AS alert
FROM j WHERE baseline - ratio >= 0.30 AND total > 500 AND baseline > 0.10
