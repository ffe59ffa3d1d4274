-- uses: stg_order_items, stg_orders
SELECT i.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS sales_month,
       count(*) AS n_items, CAST(sum(i.price) AS DECIMAL(28,2)) AS item_revenue,
       CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight_value, count(DISTINCT i.order_id) AS n_orders
FROM stg_order_items i
LEFT JOIN stg_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
