WITH counted AS (
    SELECT DISTINCT o.order_id, p.product_category_name AS product_category,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay
    FROM order_headers o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN products p ON p.product_id = i.product_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT product_category, purchase_month, count(*) AS n_orders, avg(CAST(late AS INT)) AS late_share,
       avg(delay) AS mean_delay_days, avg(delay) FILTER (WHERE late) AS mean_days_late
FROM counted
GROUP BY product_category, purchase_month
