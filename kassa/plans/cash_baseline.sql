-- Pooled cash share of non-return revenue per store over the baseline weeks before 2026-03-23.
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store
           FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-22' AND NOT is_return),
s AS (SELECT store,
        CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE transaction_type = 'Cash'), 0) AS DOUBLE) AS cash_rev,
        CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS total_rev
      FROM l GROUP BY store)
SELECT store, cash_rev, total_rev, CASE WHEN total_rev > 0 THEN cash_rev / total_rev ELSE 0 END AS ratio FROM s
