-- Late openings, early closings and closed days in the week of 2026-03-23 (staff not included).
WITH l AS (SELECT regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store, CAST(datetime - INTERVAL 4 HOUR AS DATE) AS date, datetime FROM txn_lines WHERE NOT is_return),
d AS (SELECT store, date, MIN(datetime) AS opening, MAX(datetime) AS closing FROM l GROUP BY ALL),
u AS (SELECT store, CAST(floor(median(epoch_us(opening) - epoch_us(CAST(date AS TIMESTAMP))) / 60000000) AS BIGINT) AS o,
             CAST(floor(median(epoch_us(closing) - epoch_us(CAST(date AS TIMESTAMP))) / 60000000) AS BIGINT) AS c
      FROM d WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-22' GROUP BY store),
w AS (SELECT store, CAST(day AS DATE) AS date, day + o * INTERVAL 1 MINUTE AS uo, day + c * INTERVAL 1 MINUTE AS uc
      FROM u, (SELECT unnest(generate_series(TIMESTAMP '2026-03-23', TIMESTAMP '2026-03-29', INTERVAL 1 DAY)) AS day)),
j AS (SELECT w.*, opening, closing FROM w LEFT JOIN d USING (store, date))
SELECT store, date, 'late opening' AS kind, uo AS usual, opening AS actual, (epoch_us(opening) - epoch_us(uo)) // 60000000 AS lost_min
FROM j WHERE opening >= uo + INTERVAL 60 MINUTE
UNION ALL
SELECT store, date, 'early closing', uc, closing, (epoch_us(uc) - epoch_us(closing)) // 60000000 FROM j WHERE closing <= uc - INTERVAL 60 MINUTE
UNION ALL
SELECT store, date, 'closed', uo, NULL, (epoch_us(uc) - epoch_us(uo)) // 60000000 FROM j WHERE opening IS NULL
