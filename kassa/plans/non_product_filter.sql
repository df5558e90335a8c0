-- Write-offs and free options among the distinct sold names, weekly and monthly rules.
WITH p AS (SELECT DISTINCT product FROM txn_lines WHERE product IS NOT NULL),
n AS (
  SELECT product,
    regexp_replace(lower(regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g')),
                   '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS w,
    regexp_replace(lower(product), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS m
  FROM p)
SELECT product,
  (contains(w, 'списание') OR contains(w, 'у меня нет тапиоки')
   OR w IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом',
            'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'))
    AS excluded_weekly,
  (starts_with(m, 'списание') OR starts_with(m, 'у меня нет тапиоки')
   OR m IN ('без соуса', 'без топпинга', 'без шариков', 'кетчуп 30гр', 'менее сладкий', 'со льдом',
            'соус кетчуп', 'соус сырный', 'соус сырный 30гр', 'стандартный', 'теплый', 'холодный меньше льда'))
    AS excluded_monthly
FROM n
