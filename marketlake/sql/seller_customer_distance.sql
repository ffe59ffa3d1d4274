-- uses: stg_order_items, stg_orders, stg_customers, stg_sellers, zip_points
WITH straight AS (
    SELECT i.order_id, i.order_item_id, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS km
    FROM stg_order_items i
    LEFT JOIN stg_sellers s USING (seller_id)
    LEFT JOIN zip_points a ON a.zip_code_prefix = s.zip_code_prefix
    LEFT JOIN stg_orders o ON o.order_id = i.order_id
    LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
    LEFT JOIN zip_points b ON b.zip_code_prefix = c.zip_code_prefix
)
SELECT order_id, order_item_id, 12742.0 * asin(km / 12742.0) AS distance_km FROM straight
