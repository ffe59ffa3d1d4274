WITH reviews AS (
    SELECT DISTINCT review_id, order_id, coalesce(review_score <= 2, false) AS low, lower(review_comment_message) AS message
    FROM order_reviews WHERE review_comment_message IS NOT NULL
), counted AS (
    SELECT DISTINCT r.*, p.product_category_name AS product_category
    FROM reviews r JOIN order_items i ON i.order_id = r.order_id LEFT JOIN products p ON p.product_id = i.product_id
), totals AS (
    SELECT product_category, count(*) AS n, count(*) FILTER (WHERE low) AS l FROM counted GROUP BY product_category
), terms AS (
    SELECT product_category, word, count(*) AS n_reviews, count(*) FILTER (WHERE low) AS n_low
    FROM (SELECT product_category, low, unnest(list_distinct(regexp_extract_all(message, '[\p{L}\p{M}]+'))) AS word FROM counted)
    GROUP BY product_category, word
)
SELECT t.product_category,
       CAST(row_number() OVER (PARTITION BY t.product_category ORDER BY n_low * n - n_reviews * l DESC, word) AS INT) AS rank,
       word, n_reviews, n_low, n_low - n_reviews * l / n AS excess
FROM terms t JOIN totals c ON c.product_category IS NOT DISTINCT FROM t.product_category
WHERE n_low * n > n_reviews * l
QUALIFY rank <= 10
