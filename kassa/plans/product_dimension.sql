-- Mapped rows of the hierarchy sheet, renamed for enrichment.
SELECT product_ru AS product, category, subcategory, product AS product_en, variant,
       CAST(COALESCE(featured, 0) AS INTEGER) AS featured
FROM product_map WHERE status = 'mapped'
