-- uses: order_fact
SELECT state, CAST(sum(total_payment_value) AS DECIMAL(28,2)) AS total_revenue
FROM order_fact GROUP BY state
ORDER BY total_revenue DESC NULLS FIRST, state ASC NULLS LAST
LIMIT 10
