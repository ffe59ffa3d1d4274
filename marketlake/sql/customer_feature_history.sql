-- uses: order_fact
-- Everything is counted anew at each cutoff, from all fact rows before it.
WITH span AS (
    SELECT date_trunc('month', min(purchased_at)) AS first_month, max(purchased_at) AS newest FROM order_fact
), cutoffs AS (
    SELECT CAST(unnest(generate_series(first_month + INTERVAL 1 MONTH, date_trunc('month', newest), INTERVAL 1 MONTH)) AS TIMESTAMP) AS c,
           newest
    FROM span
), before AS (
    SELECT k.c, f.* FROM cutoffs k JOIN order_fact f ON f.purchased_at < k.c
), people AS (
    SELECT c, customer_unique_id,
           CAST(CAST(c AS DATE) - CAST(max(purchased_at) AS DATE) AS INTEGER) AS recency,
           count(DISTINCT order_id) AS frequency,
           CAST(sum(total_payment_value) AS DECIMAL(28,2)) AS monetary,
           avg(review_score) AS avg_review_score
    FROM before GROUP BY c, customer_unique_id
), last_rows AS (
    SELECT c, customer_unique_id, CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS low
    FROM before
    QUALIFY row_number() OVER (PARTITION BY c, customer_unique_id
                               ORDER BY purchased_at DESC, order_id DESC, review_score ASC NULLS LAST) = 1
), category_counts AS (
    SELECT c, customer_unique_id, product_category, count(*) AS n, max(purchased_at) AS latest
    FROM before WHERE product_category IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY c, customer_unique_id, product_category
), favourites AS (
    SELECT c, customer_unique_id, product_category, count(*) OVER (PARTITION BY c, customer_unique_id) AS n_categories
    FROM category_counts
    QUALIFY row_number() OVER (PARTITION BY c, customer_unique_id
                               ORDER BY n DESC, latest DESC, product_category) = 1
), returners AS (
    SELECT DISTINCT k.c, f.customer_unique_id
    FROM cutoffs k JOIN order_fact f ON f.purchased_at >= k.c AND f.purchased_at < k.c + INTERVAL 6 MONTH
    WHERE f.customer_unique_id IS NOT NULL
)
SELECT CAST(p.c AS DATE) AS cutoff, p.customer_unique_id, p.recency, p.frequency, p.monetary, p.avg_review_score,
       l.low AS last_order_low_review_flag, v.n_categories AS number_of_unique_product_categories,
       v.product_category AS most_frequent_product_category,
       CASE WHEN p.c + INTERVAL 6 MONTH <= (SELECT newest FROM span)
            THEN CASE WHEN r.c IS NOT NULL THEN 1 ELSE 0 END END AS will_return_in_6m
FROM people p
JOIN last_rows l ON l.c = p.c AND l.customer_unique_id IS NOT DISTINCT FROM p.customer_unique_id
LEFT JOIN favourites v ON v.c = p.c AND v.customer_unique_id = p.customer_unique_id
LEFT JOIN returners r ON r.c = p.c AND r.customer_unique_id = p.customer_unique_id
