-- Dates of the 35-day window of the week starting 2026-03-23 that have lines, with period flags.
SELECT date,
       date BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' AS in_cur,
       date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22' AS in_pri,
       date BETWEEN DATE '2026-02-23' AND DATE '2026-03-22' AS in_base,
       COUNT(*) AS lines
FROM txn_lines WHERE date BETWEEN DATE '2026-02-23' AND DATE '2026-03-29'
GROUP BY date
