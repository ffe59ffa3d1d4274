-- uses: order_fact, training_cutoff
WITH hist AS (
    SELECT f.* FROM order_fact f, training_cutoff k
    WHERE f.purchased_at < k.cutoff AND f.product_category IS NOT NULL
), per_cat AS (
    SELECT customer_unique_id, product_category, count(*) AS n, max(purchased_at) AS latest
    FROM hist GROUP BY customer_unique_id, product_category
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                 ORDER BY n DESC, latest DESC, product_category ASC) AS rn
    FROM per_cat
)
SELECT customer_unique_id, count(*) AS number_of_unique_product_categories,
       max(CASE WHEN rn = 1 THEN product_category END) AS most_frequent_product_category
FROM ranked
GROUP BY customer_unique_id
