-- Waits of an hour or more after a tapioca sale in which the store went on selling, over all dates.
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store FROM txn_lines WHERE NOT is_return),
m AS (SELECT DISTINCT store, date, datetime FROM l
      WHERE regexp_matches(product, '(?i)тапиок') AND NOT regexp_matches(product, '(?i)не тапиок')
        AND (qty > 0 OR transaction_type = 'Non-Fiscal')),
g AS (SELECT store, date, datetime AS last_sale, lead(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS resumed_at FROM m)
SELECT g.store, g.date, last_sale, last_sale + INTERVAL 60 MINUTE AS alert_at, resumed_at,
       CAST(SUM(CAST(l.revenue AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
FROM g JOIN l ON l.store = g.store AND l.date = g.date AND l.datetime > last_sale AND (resumed_at IS NULL OR l.datetime < resumed_at)
GROUP BY ALL HAVING MAX(l.datetime) >= last_sale + INTERVAL 60 MINUTE
