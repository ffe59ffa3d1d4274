-- uses: order_fact
-- One row: the cutoff six calendar months before the latest purchase, and the label window end.
SELECT max(purchased_at) - INTERVAL 6 MONTH AS cutoff,
       (max(purchased_at) - INTERVAL 6 MONTH) + INTERVAL 6 MONTH AS window_end
FROM order_fact
