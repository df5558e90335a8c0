-- Kept orders counted per tender type.
WITH p AS (SELECT DISTINCT ON (page_id) * FROM order_pages),
o AS (SELECT unnest(orders) AS o FROM p WHERE orders IS NOT NULL),
k AS (SELECT o, o.Payments[1] AS p1 FROM o WHERE NOT COALESCE(o.Deleted, false) AND COALESCE(len(o.SaleNomenclatures), 0) > 0),
t AS (SELECT o, p1,
        COALESCE(CASE WHEN p1.BankSum <> 0 THEN p1.BankSum END, p1.PayBank, 0) AS bank,
        COALESCE(CASE WHEN p1.CashSum <> 0 THEN p1.CashSum END, p1.PayCash, 0) AS cash FROM k)
SELECT CASE WHEN contains(lower(COALESCE(o.CustomerName, '')), 'онлайн') THEN 'Online'
            WHEN COALESCE(len(o.Payments), 0) = 0 THEN 'Non-Fiscal'
            WHEN bank > 0 AND cash > 0 THEN 'Mixed'
            WHEN bank > 0 THEN 'Card'
            WHEN cash > 0 THEN 'Cash'
            WHEN COALESCE(p1.Nonfiscal, false) THEN 'Non-Fiscal'
            ELSE 'Unknown' END AS transaction_type,
       COUNT(*) AS orders
FROM t GROUP BY 1
