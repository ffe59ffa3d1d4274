-- uses: order_fact
SELECT state, count(DISTINCT customer_unique_id) AS number_of_customers
FROM order_fact GROUP BY state
ORDER BY number_of_customers DESC, state ASC NULLS LAST
LIMIT 10
