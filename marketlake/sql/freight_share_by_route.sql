-- uses: stg_order_items, stg_orders, stg_customers, stg_sellers
WITH t AS (
    SELECT s.state AS seller_state, c.state AS customer_state,
           CAST(date_trunc('month', o.purchased_at) AS DATE) AS sales_month,
           count(*) AS n_items, CAST(sum(i.price) AS DECIMAL(28,2)) AS item_revenue,
           CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight_value
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN item_revenue <> 0 THEN CAST(freight_value AS DOUBLE) / CAST(item_revenue AS DOUBLE) END AS freight_share
FROM t
