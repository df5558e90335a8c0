-- Each recommended batch size against every day of its group's history.
WITH l AS (SELECT *, hour(datetime) + minute(datetime) / 60.0 AS h FROM txn_lines
           WHERE regexp_matches(product, '(?i)тапиок') AND transaction_type <> 'Non-Fiscal'),
d AS (SELECT store_name, date, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CASE WHEN h >= 2 AND h < 16 THEN '9:30 AM' WHEN h >= 16 AND h < 20 THEN '2:00 PM' ELSE '6:00 PM' END AS slot,
        CAST(SUM(CAST(CASE WHEN is_return THEN -abs(qty) ELSE abs(qty) END AS DECIMAL(20, 6))) AS DOUBLE) AS actual
      FROM l GROUP BY ALL),
w AS (SELECT * FROM d WHERE date >= (SELECT MAX(date) FROM d) - INTERVAL 90 DAY),
s AS (SELECT store_name, slot, day_type, avg(actual) AS a, quantile_cont(actual, 0.75) AS p75,
             quantile_cont(actual, 0.90) AS p90, quantile_cont(actual, 0.95) AS p95, max(actual) AS mx
      FROM w GROUP BY ALL),
r AS (SELECT store_name, slot, day_type, standard, CAST(ceil(round(v, 9)) AS BIGINT) AS recommended
      FROM s UNPIVOT (v FOR standard IN (a AS 'avg', p75 AS 'p75', p90 AS 'p90', p95 AS 'p95', mx AS 'max'))),
j AS (SELECT r.*, d.actual, greatest(0, d.actual - r.recommended) AS sf FROM r JOIN d USING (store_name, slot, day_type))
SELECT store_name, slot, day_type, standard, recommended, COUNT(*) AS total_days,
       COUNT(*) FILTER (WHERE actual > recommended) AS days_under,
       round_even(COUNT(*) FILTER (WHERE actual > recommended) * 100.0 / COUNT(*), 1) AS pct_under,
       CAST(COALESCE(ceil(round(avg(sf) FILTER (WHERE sf > 0), 9)), 0) AS BIGINT) AS avg_shortfall,
       CAST(trunc(max(sf)) AS BIGINT) AS max_shortfall
FROM j GROUP BY store_name, slot, day_type, standard, recommended
