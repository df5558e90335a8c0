-- Terminal inventory with a flag for terminals in the live mapping.
WITH i AS (
-- Orders and lines per terminal and store; unknown stores named by their terminal suffix.
WITH names AS (SELECT right(rnm, 4) AS suffix, MIN(store) AS name FROM terminals WHERE NOT in_config GROUP BY 1),
inv AS (SELECT rnm, store_name, COUNT(DISTINCT order_number) AS orders, COUNT(*) AS lines FROM txn_lines GROUP BY 1, 2)
SELECT i.rnm, CASE WHEN contains(i.store_name, 'UNKNOWN') AND n.name IS NOT NULL THEN n.name ELSE i.store_name END AS store_name,
       i.orders, i.lines
FROM inv i LEFT JOIN names n ON right(i.rnm, 4) = n.suffix
)
SELECT i.*, i.rnm IN (SELECT rnm FROM terminals WHERE in_config) AS mapped FROM i
