WITH bought AS (
    SELECT DISTINCT b.customer_unique_id AS person, p.product_category_name AS category
    FROM order_items i JOIN order_headers o ON o.order_id = i.order_id JOIN buyers b ON b.customer_id = o.customer_id
         JOIN products p ON p.product_id = i.product_id
    WHERE b.customer_unique_id IS NOT NULL AND p.product_category_name IS NOT NULL
), sizes AS (
    SELECT category, count(*) AS n FROM bought GROUP BY category
), pairs AS (
    SELECT x.category AS category_a, y.category AS category_b, count(*) AS n_both
    FROM bought x JOIN bought y ON x.person = y.person AND x.category < y.category GROUP BY 1, 2
)
SELECT category_a, category_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT person) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sizes a ON a.category = category_a JOIN sizes b ON b.category = category_b
