-- uses: stg_products, stg_product_category_name_translation
SELECT p.product_id, t.product_category_name_english AS product_category, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM stg_products p
LEFT JOIN stg_product_category_name_translation t ON p.product_category = t.product_category_name
