-- Daily totals over the newest version of each stock-day.
-- uses: tidy_trades
SELECT trade_date, count(*) AS n_stocks, count(*) FILTER (ret > 0) AS n_up,
       count(*) FILTER (ret < 0) AS n_down, sum(traded_value) AS traded_value,
       sum(total_cap_k * 1000) AS total_cap
FROM (
    SELECT * FROM tidy_trades
    QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY received_at DESC) = 1
)
GROUP BY trade_date
