SELECT order_id, CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS purchase_day_of_week,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month
FROM order_headers
