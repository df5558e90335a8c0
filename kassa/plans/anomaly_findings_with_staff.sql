-- Every anomaly finding of the week of 2026-03-23 with the staff on duty.
WITH ls AS (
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
),
ca AS (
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
),
sg AS (
-- Hour-long stretches without a sale per store-day in the week of 2026-03-23 (staff not included).
WITH t AS (SELECT DISTINCT regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store, date, datetime
           FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT is_return),
g AS (SELECT store, date, lag(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS gap_start, datetime AS gap_end FROM t)
SELECT store, date, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_min
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= CAST(3600000000 AS BIGINT)
),
so AS (
-- Tapioca stock-out gaps in the week of 2026-03-23 with revenue strictly inside (staff not included).
WITH l AS (SELECT *, regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store
           FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AND NOT is_return),
m AS (SELECT DISTINCT store, date, datetime FROM l
      WHERE regexp_matches(product, '(?i)тапиок') AND NOT regexp_matches(product, '(?i)не тапиок')
        AND (qty > 0 OR transaction_type = 'Non-Fiscal')),
g AS (SELECT store, date, lag(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS gap_start, datetime AS gap_end FROM m),
k AS (SELECT * FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= CAST(3600000000 AS BIGINT)),
r AS (SELECT k.store, k.date, k.gap_start, k.gap_end, COALESCE(SUM(CAST(l.revenue AS DECIMAL(20, 6))), 0) AS inside
      FROM k LEFT JOIN l ON l.store = k.store AND l.datetime > k.gap_start AND l.datetime < k.gap_end GROUP BY ALL)
SELECT store, date, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_min,
       CAST(round_even(inside, 0) AS BIGINT) AS rev_in_gap
FROM r WHERE inside >= 1000
),
u AS (
  SELECT 'low_sales' AS kind, store, date, CAST(NULL AS TIMESTAMP) AS gap_start, CAST(revenue AS DOUBLE) AS measure, CAST(NULL AS VARCHAR) AS label FROM ls
  UNION ALL SELECT 'cash_drop', store, date, NULL, CAST(decline AS DOUBLE), alert FROM ca
  UNION ALL SELECT 'sales_gap', store, date, gap_start, CAST(gap_min AS DOUBLE), NULL FROM sg
  UNION ALL SELECT 'stockout', store, date, gap_start, CAST(rev_in_gap AS DOUBLE), NULL FROM so),
st AS (
WITH r AS (SELECT DISTINCT ON (sheet_id, snapshot_date, row_no) * FROM rota_rows),
h AS (SELECT sheet_id, snapshot_date, unnest(range(len(cells))) AS ordinal, unnest(cells) AS label FROM r WHERE row_no = 0),
c AS (SELECT *, regexp_replace(label, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS t FROM h
      WHERE ordinal >= 1 AND label IS NOT NULL),
cols AS (
  SELECT sheet_id, snapshot_date, ordinal,
         CASE WHEN contains(label, ' - ')
              THEN regexp_replace(regexp_extract(label, '(?s)^(.*) - (.*)$', 1), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
              ELSE t END AS store,
         CASE WHEN contains(label, ' - ')
              THEN regexp_replace(regexp_extract(label, '(?s)^(.*) - (.*)$', 2), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
              END AS shift
  FROM c WHERE t <> '' AND NOT starts_with(t, 'Unnamed') AND NOT starts_with(t, 'проверка')),
d AS (SELECT sheet_id, snapshot_date, row_no,
             CASE WHEN regexp_matches(cells[1], '^\d{2}\.\d{2}\.\d{4}$') THEN CAST(try_strptime(cells[1], '%d.%m.%Y') AS DATE) END AS date,
             unnest(range(len(cells))) AS ordinal, unnest(cells) AS employee
      FROM r WHERE row_no >= 1),
sched AS (
  SELECT d.sheet_id, d.snapshot_date, d.row_no, d.ordinal, d.date, cols.store, cols.shift, d.employee,
         upper(regexp_replace(cols.store, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS label
  FROM d JOIN cols USING (sheet_id, snapshot_date, ordinal)
  WHERE d.date IS NOT NULL AND d.employee IS NOT NULL
    AND regexp_replace(d.employee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') <> ''),
days AS (SELECT DISTINCT regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS store_name, date FROM txn_lines
              WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'),
names AS (SELECT DISTINCT store_name FROM days),
cands AS (
  SELECT store_name, upper(regexp_replace(store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS cand FROM names
  UNION
  SELECT n.store_name, upper(regexp_replace(a.alias, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
  FROM names n JOIN store_aliases a ON a.kind = 'rota'
   AND upper(regexp_replace(a.store, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
     = upper(regexp_replace(n.store_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))),
pairs AS (
  SELECT dy.store_name, dy.date, s.ordinal, s.snapshot_date, s.sheet_id, s.row_no, s.shift, s.employee,
         MIN(CASE WHEN c.cand = s.label THEN 1
                  WHEN contains(s.label, c.cand) OR contains(c.cand, s.label) THEN 2 END) AS tier
  FROM days dy JOIN sched s ON s.date = dy.date JOIN cands c ON c.store_name = dy.store_name
  GROUP BY ALL),
best AS (SELECT *, MIN(tier) OVER (PARTITION BY store_name, date) AS bt FROM pairs WHERE tier IS NOT NULL),
e AS (SELECT store_name, date, ordinal, snapshot_date, sheet_id, row_no,
             regexp_replace(employee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS emp,
             regexp_replace(shift, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS sh
      FROM best WHERE tier = bt),
e2 AS (SELECT *, CASE WHEN sh IS NULL OR lower(sh) IN ('', 'nan', '-') THEN emp ELSE emp || ' (' || sh || ')' END AS entry
       FROM e WHERE emp <> '' AND lower(emp) <> 'nan'),
f AS (SELECT store_name, date, entry, MIN((ordinal, snapshot_date, sheet_id, row_no)) AS rk FROM e2 GROUP BY ALL),
lst AS (SELECT store_name, date, string_agg(entry, ', ' ORDER BY rk, entry) AS staff FROM f GROUP BY ALL),
empty AS (SELECT COUNT(*) = 0 AS is_empty FROM sched)
SELECT dy.store_name, dy.date, CASE WHEN empty.is_empty THEN '—' ELSE COALESCE(lst.staff, 'Unscheduled') END AS staff
FROM days dy CROSS JOIN empty LEFT JOIN lst USING (store_name, date)
)
SELECT u.kind, u.store, u.date, u.gap_start, u.measure, u.label, st.staff
FROM u LEFT JOIN st ON st.store_name = u.store AND st.date = u.date
