-- The ratios of each version of a stock-day.
-- uses: tidy_trades, point_in_time_fundamentals
SELECT stock_id, trade_date, received_at,
       float_cap_k * 1000 AS size,
       nullif(recurring_profit / cap, 'NaN') AS ep,
       nullif(book_equity / cap, 'NaN') AS bm,
       nullif((cash_end - cash_begin) / cap, 'NaN') AS cp,
       nullif(abs(ret) / (traded_value / 1000000), 'NaN') AS illiquidity,
       nullif(traded_value / (cap / close), 'NaN') AS turnover
FROM (SELECT DISTINCT *, total_cap_k * 1000 AS cap FROM tidy_trades)
JOIN point_in_time_fundamentals USING (stock_id, trade_date)
