-- Stored lines from 2026-03-01 on, unchanged.
SELECT * FROM txn_lines WHERE date >= DATE '2026-03-01'
