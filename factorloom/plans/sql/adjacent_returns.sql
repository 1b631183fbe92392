-- Returns of the neighbouring slots, from the dense grid.
-- uses: stock_day_means, dense_return_grid
SELECT stock_id, trade_date, previous_ret, ret, following_ret
FROM stock_day_means
LEFT JOIN (
    SELECT stock_id, trade_date, lag(ret) OVER w AS previous_ret, lead(ret) OVER w AS following_ret
    FROM dense_return_grid WINDOW w AS (PARTITION BY stock_id ORDER BY slot_no)
) USING (stock_id, trade_date)
