-- uses: order_fact, training_cutoff
SELECT k.cutoff, k.window_end,
       count(*) FILTER (WHERE f.purchased_at < k.cutoff) AS history_rows,
       count(*) FILTER (WHERE f.purchased_at >= k.cutoff AND f.purchased_at < k.window_end) AS label_rows
FROM order_fact f, training_cutoff k
GROUP BY k.cutoff, k.window_end
