SELECT order_id, order_approved_at
FROM order_headers
WHERE order_approved_at IS NOT NULL AND trim(order_approved_at) <> ''
  AND NOT coalesce(regexp_full_match(trim(order_approved_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND TRY_CAST(trim(order_approved_at) AS TIMESTAMP) IS NOT NULL, false)
