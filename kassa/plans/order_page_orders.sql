-- One row per order of each distinct landed page.
WITH p AS (SELECT DISTINCT ON (page_id) * FROM order_pages),
o AS (SELECT page_id, point_id, page_no, outcome.hasMore AS has_more, unnest(orders) AS o,
             unnest(range(len(orders))) AS pos FROM p WHERE orders IS NOT NULL)
SELECT page_id, point_id, page_no, CAST(pos AS INTEGER) AS order_pos, o.Number AS number, o.DateWTZ AS date_wtz,
       o.CustomerName AS customer_name, COALESCE(o.Deleted, false) AS deleted, COALESCE(o.Return, false) AS is_return,
       CAST(COALESCE(len(o.Payments), 0) AS INTEGER) AS n_payments,
       CAST(COALESCE(len(o.SaleNomenclatures), 0) AS INTEGER) AS n_items, has_more
FROM o
