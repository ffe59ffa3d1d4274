WITH ids AS (
    SELECT order_id FROM order_headers UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
), sums AS (
    SELECT order_id,
           (SELECT sum(price + freight_value) FROM order_items i WHERE i.order_id = ids.order_id) AS order_value,
           (SELECT sum(v) FROM (SELECT any_value(payment_value) AS v FROM order_payments p
                                WHERE p.order_id = ids.order_id GROUP BY payment_sequential)) AS paid_value,
           (SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = ids.order_id) AS total
    FROM ids WHERE order_id IS NOT NULL
)
SELECT order_id, CAST(order_value AS DECIMAL(28,2)) AS order_value, CAST(paid_value AS DECIMAL(28,2)) AS paid_value,
       CAST(coalesce(total - paid_value, 0) AS DECIMAL(28,2)) AS repeated_value,
       CAST(paid_value - order_value AS DECIMAL(28,2)) AS difference,
       CASE WHEN order_value IS NULL THEN 'no_items' WHEN paid_value IS NULL THEN 'unpaid'
            ELSE ['short', 'match', 'over'][CAST(sign(paid_value - order_value) AS INT) + 2] END AS outcome
FROM sums
