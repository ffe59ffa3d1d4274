-- uses: stg_order_payments, stg_orders
WITH mix AS (
    SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS sales_month, p.payment_type, p.payment_installments,
           count(DISTINCT p.order_id) AS n_orders, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS payment_value
    FROM stg_order_payments p
    LEFT JOIN stg_orders o ON p.order_id = o.order_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(payment_value) OVER (PARTITION BY sales_month) <> 0
               THEN CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER (PARTITION BY sales_month) AS DOUBLE) END AS value_share
FROM mix
