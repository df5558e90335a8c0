-- The schedule snapshot stored for the download of 2026-03-16 (second half of March 2026).
WITH u AS (
-- Rota sheets unpivoted to one row per non-blank staff cell of a dated row.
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
      FROM r WHERE row_no >= 1)
SELECT d.sheet_id, d.snapshot_date, d.row_no, CAST(d.ordinal AS INTEGER) AS ordinal, d.date, cols.store, cols.shift, d.employee
FROM d JOIN cols USING (sheet_id, snapshot_date, ordinal)
WHERE d.date IS NOT NULL AND d.employee IS NOT NULL
  AND regexp_replace(d.employee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') <> ''
)
SELECT date, store, shift, employee, 2026 AS snapshot_year, 3 AS snapshot_month, 2 AS snapshot_half
FROM u WHERE snapshot_date = DATE '2026-03-16'
