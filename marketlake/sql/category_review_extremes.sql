-- uses: order_fact
WITH per_cat AS (
    SELECT product_category, avg(review_score) AS average_review_score,
           count(DISTINCT order_id) AS number_of_reviews
    FROM order_fact WHERE product_category IS NOT NULL GROUP BY product_category
), best AS (
    SELECT * FROM per_cat ORDER BY average_review_score DESC NULLS FIRST, product_category ASC LIMIT 5
), worst AS (
    SELECT * FROM per_cat ORDER BY average_review_score ASC NULLS LAST, product_category ASC LIMIT 5
)
SELECT * FROM (SELECT * FROM best UNION ALL SELECT * FROM worst) u
ORDER BY average_review_score DESC NULLS FIRST, product_category ASC
