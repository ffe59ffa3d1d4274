-- uses: stg_order_items, stg_orders, stg_customers, payment_rollup, stg_order_reviews, stg_products, stg_sellers
SELECT i.order_item_id, i.order_id, i.seller_id, i.product_id, o.customer_id, c.customer_unique_id,
       o.purchased_at, o.order_status, o.delivered_to_customer_at, p.product_category,
       s.city AS seller_city, s.state AS seller_state, c.city, c.state, i.price, i.freight_value,
       pay.total_payment_value, pay.max_payment_installments, pay.primary_payment_type,
       r.review_score, r.review_comment_message,
       CAST(CAST(o.delivered_to_customer_at AS DATE) - CAST(o.purchased_at AS DATE) AS INTEGER) AS days_to_delivery,
       coalesce(o.delivered_to_customer_at > o.estimated_delivery_at, false) AS is_late
FROM stg_order_items i
LEFT JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN payment_rollup pay ON i.order_id = pay.order_id
LEFT JOIN stg_order_reviews r ON i.order_id = r.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
