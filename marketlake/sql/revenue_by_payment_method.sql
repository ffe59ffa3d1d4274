-- uses: order_fact
SELECT primary_payment_type, CAST(sum(total_payment_value) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT order_id) AS number_of_orders
FROM order_fact GROUP BY primary_payment_type
ORDER BY total_revenue DESC NULLS FIRST, primary_payment_type ASC NULLS LAST
