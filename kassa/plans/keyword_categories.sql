-- Fallback category of each distinct weekly lookup name by ordered substring rules.
WITH p AS (SELECT DISTINCT product FROM txn_lines WHERE product IS NOT NULL),
l AS (SELECT DISTINCT regexp_replace(regexp_replace(
        regexp_replace(product, '[\pZ\t-\r\x{85}]+', ' ', 'g'),
        '(?i)[\pZ\t-\r\x{85}]*(\(шарики не включены\)|\(без шариков\)|\(no balls\))', '', 'g'),
        '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS lookup FROM p),
c AS (SELECT lookup,
  CASE
    WHEN regexp_matches(lower(lookup), 'тапиок|джус болл|топпинг|пенк|желе|сироп|молоко|кусочк|добавк') THEN 1
    WHEN regexp_matches(lower(lookup), 'чай|ти|лимонад|коктейль|кофе|латте|раф|капучино|бамбл|фраппучино|мокка|американо') THEN 2
    WHEN regexp_matches(lower(lookup), 'блинчик|корн дог|корн-дог|сосис|сыр|сендвич') THEN 3
    WHEN regexp_matches(lower(lookup), 'моти|печень|чизкейк|торт|макарон') THEN 4
    ELSE 5 END AS r FROM l)
SELECT lookup,
  CASE r WHEN 1 THEN 'Toppings & Modifiers' WHEN 2 THEN 'Drink' WHEN 3 THEN 'Food' WHEN 4 THEN 'Dessert' ELSE 'Other' END AS category,
  CASE r WHEN 1 THEN 'Add-ons' WHEN 2 THEN 'Other Drinks' WHEN 3 THEN 'Snacks' WHEN 4 THEN 'Sweets' ELSE 'Miscellaneous' END AS subcategory
FROM c
