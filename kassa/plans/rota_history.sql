-- Unbroken stays of each employee on a post over the downloads of its rota sheet.
WITH u AS (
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
  AND regexp_replace(d.employee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') <> ''),
v AS (SELECT DISTINCT sheet_id, snapshot_date, CAST(try_strptime(cells[1], '%d.%m.%Y') AS DATE) AS date FROM rota_rows
      WHERE row_no >= 1 AND regexp_matches(cells[1], '^\d{2}\.\d{2}\.\d{4}$')),
p AS (SELECT DISTINCT sheet_id, date, store, shift, regexp_replace(employee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS employee, snapshot_date FROM u),
q AS (SELECT * FROM p WHERE employee <> '-'),
-- a stay starts where the covering download before has not got them, and ends at the first one after without them
x AS (SELECT q.*, (SELECT MAX(v.snapshot_date) FROM v WHERE v.sheet_id = q.sheet_id AND v.date = q.date AND v.snapshot_date < q.snapshot_date) AS before FROM q),
starts AS (SELECT x.* FROM x LEFT JOIN q ON q.sheet_id = x.sheet_id AND q.date = x.date AND q.store = x.store
             AND q.shift IS NOT DISTINCT FROM x.shift AND q.employee = x.employee AND q.snapshot_date = x.before
           WHERE q.employee IS NULL),
away AS (SELECT s.sheet_id, s.date, s.store, s.shift, s.employee, s.snapshot_date, MIN(v.snapshot_date) AS known_to
         FROM starts s JOIN v ON v.sheet_id = s.sheet_id AND v.date = s.date AND v.snapshot_date > s.snapshot_date
         LEFT JOIN q ON q.sheet_id = s.sheet_id AND q.date = s.date AND q.store = s.store
           AND q.shift IS NOT DISTINCT FROM s.shift AND q.employee = s.employee AND q.snapshot_date = v.snapshot_date
         WHERE q.employee IS NULL GROUP BY ALL)
SELECT s.sheet_id, s.date, s.store, s.shift, s.employee, s.snapshot_date AS known_from, a.known_to, s.before IS NULL AS initial,
       CASE WHEN s.before IS NOT NULL THEN CAST(s.date - s.snapshot_date AS INTEGER) END AS added_notice,
       CAST(s.date - a.known_to AS INTEGER) AS removed_notice
FROM starts s LEFT JOIN away a ON a.sheet_id = s.sheet_id AND a.date = s.date AND a.store = s.store
  AND a.shift IS NOT DISTINCT FROM s.shift AND a.employee = s.employee AND a.snapshot_date = s.snapshot_date
