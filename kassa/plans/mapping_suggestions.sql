-- The three hierarchy names most similar to each sold name without an entry, by shared runs of three characters.
WITH s AS (SELECT regexp_replace(regexp_replace(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup, revenue, lower(regexp_replace(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS low FROM txn_lines WHERE product IS NOT NULL),
sold AS (SELECT lookup, CAST(SUM(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS revenue FROM s
  WHERE lookup <> '' AND NOT (contains(low, 'списание') OR contains(low, 'у меня нет тапиоки')
    OR low IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом', 'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'))
  GROUP BY lookup),
k AS (SELECT regexp_replace(regexp_replace(regexp_replace(product_ru, '[\pZ\t-\r\x{85}]+', ' ', 'g'), '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS known, product_ru, category, subcategory, product AS product_en FROM product_map WHERE status = 'mapped'),
known AS (SELECT DISTINCT ON (known) * FROM k WHERE known <> ''
          ORDER BY known, product_ru <> known, category NULLS FIRST, subcategory NULLS FIRST, product_en NULLS FIRST),
a AS (SELECT lookup, revenue, list_distinct([substring(' ' || lower(lookup) || ' ', i, 3) FOR i IN range(1, length(lookup) + 1)]) AS ra
      FROM sold WHERE lookup NOT IN (SELECT known FROM known)),
b AS (SELECT *, list_distinct([substring(' ' || lower(known) || ' ', i, 3) FOR i IN range(1, length(known) + 1)]) AS rb FROM known),
c AS (SELECT *, len(list_intersect(ra, rb)) AS shared FROM a, b),
r AS (SELECT *, shared / (len(ra) + len(rb) - shared) AS similarity FROM c WHERE shared > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY lookup ORDER BY similarity DESC, known) AS rank FROM r)
SELECT lookup, CAST(rank AS INTEGER) AS rank, known, category, subcategory, product_en, similarity, revenue FROM o WHERE rank <= 3
