-- uses: stg_order_payments
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_payment_value,
       max(payment_installments) AS max_payment_installments, max(payment_type) AS primary_payment_type
FROM stg_order_payments
GROUP BY order_id
