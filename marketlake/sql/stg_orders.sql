-- Staged orders: typed times; approval parsed only from ISO text.
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
       CASE WHEN regexp_full_match(trim(order_approved_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(trim(order_approved_at) AS TIMESTAMP) END AS approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_to_carrier_at,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_to_customer_at,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date
FROM order_headers
