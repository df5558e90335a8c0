-- Net tapioca demand per store, date, day type and cooking slot.
WITH l AS (SELECT *, hour(datetime) + minute(datetime) / 60.0 AS h FROM txn_lines
           WHERE regexp_matches(product, '(?i)тапиок') AND transaction_type <> 'Non-Fiscal')
SELECT store_name, date, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN h >= 2 AND h < 16 THEN '9:30 AM' WHEN h >= 16 AND h < 20 THEN '2:00 PM' ELSE '6:00 PM' END AS slot,
       CAST(SUM(CAST(CASE WHEN is_return THEN -abs(qty) ELSE abs(qty) END AS DECIMAL(20, 6))) AS DOUBLE) AS actual
FROM l GROUP BY ALL
