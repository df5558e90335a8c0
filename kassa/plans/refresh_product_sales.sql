-- Daily product rows of 2026-03-23..29 rebuilt from the stored lines.
SELECT date, store_name AS store, product,
       CAST(SUM(CAST(qty AS DECIMAL(20, 6))) AS DOUBLE) AS qty,
       CAST(trunc(SUM(CAST(revenue AS DECIMAL(20, 6)))) AS BIGINT) AS revenue
FROM txn_lines WHERE product IS NOT NULL AND date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
GROUP BY ALL
