WITH places AS (
  SELECT 'buyer' AS side, customer_id AS id, customer_state AS state, customer_city AS written FROM buyers
  UNION ALL
  SELECT 'seller', seller_id, seller_state, seller_city FROM sellers
), cities AS (
  SELECT side, id, state, trim(regexp_replace(strip_accents(lower(written)), '\s+', ' ', 'g')) AS city FROM places
), sales AS (
  SELECT i.price, b.state AS b_state, b.city AS b_city, s.state AS s_state, s.city AS s_city
  FROM order_items i
  LEFT JOIN order_headers o ON o.order_id = i.order_id
  LEFT JOIN cities b ON b.side = 'buyer' AND b.id = o.customer_id
  LEFT JOIN cities s ON s.side = 'seller' AND s.id = i.seller_id
), demand AS (
  SELECT b_state, b_city, sum(price) AS bought, sum(price) FILTER (s_state = b_state AND s_city = b_city) AS locally
  FROM sales GROUP BY ALL
), supply AS (
  SELECT s_state, s_city, sum(price) AS sold FROM sales GROUP BY ALL
), listed AS (
  SELECT state, city, count(*) FILTER (side = 'seller') AS n_sellers FROM cities GROUP BY ALL
)
SELECT state, city, n_sellers, CAST(coalesce(bought, 0) AS DECIMAL(28,2)) AS bought,
       CAST(coalesce(sold, 0) AS DECIMAL(28,2)) AS sold, CAST(coalesce(locally, 0) AS DECIMAL(28,2)) AS bought_locally
FROM listed
LEFT JOIN demand ON b_state = state AND b_city = city
LEFT JOIN supply ON s_state = state AND s_city = city
