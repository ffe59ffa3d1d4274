-- uses: order_fact, product_features
SELECT pf.product_category AS category_english,
       CAST(date_trunc('month', f.purchased_at) AS DATE) AS sales_month,
       CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT f.order_id) AS n_orders
FROM order_fact f LEFT JOIN product_features pf ON f.product_id = pf.product_id
GROUP BY 1, 2
