-- Staff per store-day with sales, 2026-03-23..29, by brute force: every rota cell of the date is
-- tested against every candidate name of the store.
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
days AS (SELECT DISTINCT store_name, date FROM txn_lines WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'),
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
