-- Kept orders of distinct pages flattened into item lines and modifier lines.
WITH p AS (SELECT DISTINCT ON (page_id) * FROM order_pages),
o AS (SELECT unnest(orders) AS o FROM p WHERE orders IS NOT NULL),
k AS (SELECT o,
        CASE WHEN o.Payments[1].KKTNumber IS NULL OR o.Payments[1].KKTNumber = '' THEN 'Non-Fiscal'
             ELSE o.Payments[1].KKTNumber END AS rnm,
        COALESCE(o.CustomerName, '') AS customer_name,
        contains(lower(COALESCE(o.CustomerName, '')), 'онлайн') AS online,
        COALESCE(o.Return, false) AS is_return,
        COALESCE(CASE WHEN o.Payments[1].BankSum <> 0 THEN o.Payments[1].BankSum END, o.Payments[1].PayBank, 0) AS bank,
        COALESCE(CASE WHEN o.Payments[1].CashSum <> 0 THEN o.Payments[1].CashSum END, o.Payments[1].PayCash, 0) AS cash
      FROM o WHERE NOT COALESCE(o.Deleted, false) AND COALESCE(len(o.SaleNomenclatures), 0) > 0),
h AS (SELECT k.*, CAST(regexp_extract(o.DateWTZ, '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) AS datetime,
        CASE WHEN online THEN 'Online' WHEN COALESCE(len(o.Payments), 0) = 0 THEN 'Non-Fiscal'
             WHEN bank > 0 AND cash > 0 THEN 'Mixed' WHEN bank > 0 THEN 'Card' WHEN cash > 0 THEN 'Cash'
             WHEN COALESCE(o.Payments[1].Nonfiscal, false) THEN 'Non-Fiscal' ELSE 'Unknown' END AS transaction_type
      FROM k),
items AS (SELECT h.*, unnest(o.SaleNomenclatures) AS it FROM h),
lines AS (
  SELECT datetime, o, rnm, customer_name, online, is_return, transaction_type,
         it.Name AS product, false AS is_topping, it.Quantity AS q, it.CatalogPrice AS price,
         it.CheckDiscount AS cd, it.TotalDiscount AS td FROM items
  UNION ALL
  SELECT datetime, o, rnm, customer_name, online, is_return, transaction_type,
         pos.Name, true, pos.Quantity, pos.CatalogPrice, pos.CheckDiscount, pos.TotalDiscount
  FROM (SELECT *, unnest(it.Positions) AS pos FROM items WHERE it.Positions IS NOT NULL) x
  WHERE COALESCE(pos.IsModifier, false)),
v AS (SELECT *, COALESCE(CASE WHEN cd <> 0 THEN cd END, td, 0) AS disc, CASE WHEN is_return THEN -1.0 ELSE 1.0 END AS sgn
      FROM lines)
SELECT datetime, CAST(datetime AS DATE) AS date, o.Number AS order_number,
       COALESCE(t.store, 'UNKNOWN_' || right(v.rnm, 4)) AS store_name, v.rnm, transaction_type, customer_name, online,
       product, is_return, is_topping, COALESCE(q, 0) * sgn AS qty,
       CASE WHEN online THEN disc * sgn ELSE (COALESCE(price, 0) * COALESCE(q, 0) - disc) * sgn END AS revenue,
       disc AS discount_amount
FROM v LEFT JOIN (SELECT rnm, store FROM terminals WHERE in_config) t ON t.rnm = v.rnm
