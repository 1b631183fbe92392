-- Each stock's last row of every month, with the next month's return.
-- uses: rankable_panel, monthly_returns
WITH last_days AS (
    SELECT stock_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           * EXCLUDE (stock_id)
    FROM rankable_panel
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_id, month_start)
)
SELECT d.*, m.ret AS next_ret
FROM last_days d
LEFT JOIN monthly_returns m
    ON m.stock_id = d.stock_id AND m.month_start = d.month_start + INTERVAL 1 MONTH
