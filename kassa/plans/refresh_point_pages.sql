-- Landed and missing pages per sales point.
WITH landed AS (SELECT DISTINCT ON (page_id) page_id, point_id, page_no, coalesce(len(orders), 0) AS n,
                       coalesce(outcome.hasMore, false) AS more FROM partial_pages),
points AS (SELECT point_id FROM sales_points UNION SELECT point_id FROM landed),
due AS (SELECT point_id, 0 AS page_no FROM points UNION ALL SELECT point_id, page_no FROM landed
        UNION ALL SELECT point_id, page_no + 1 FROM landed WHERE n > 0 AND more),
numbers AS (SELECT point_id, unnest(range(0, CAST(max(page_no) + 1 AS BIGINT))) AS page_no FROM due GROUP BY point_id),
gone AS (SELECT point_id, count(*) AS missing, min(page_no) AS first_missing
         FROM numbers ANTI JOIN landed USING (point_id, page_no) GROUP BY point_id),
totals AS (SELECT point_id, count(*) AS pages, sum(n) AS orders FROM landed GROUP BY point_id)
SELECT point_id, store, coalesce(pages, 0) AS pages, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       coalesce(missing, 0) AS missing, CAST(first_missing AS INT) AS first_missing, missing IS NULL AS complete
FROM points LEFT JOIN sales_points USING (point_id) LEFT JOIN totals USING (point_id) LEFT JOIN gone USING (point_id)
