-- uses: order_fact
SELECT is_late, count(DISTINCT order_id) AS number_of_orders, avg(review_score) AS average_review_score
FROM order_fact WHERE review_score IS NOT NULL
GROUP BY is_late ORDER BY is_late ASC NULLS LAST
