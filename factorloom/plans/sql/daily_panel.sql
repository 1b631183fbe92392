-- The default mode's panel.
-- uses: tidy_trades, point_in_time_fundamentals, same_day_characteristics
-- uses: rolling_return_characteristics
SELECT *
FROM tidy_trades
JOIN point_in_time_fundamentals USING (stock_id, trade_date)
JOIN same_day_characteristics USING (stock_id, trade_date, received_at)
JOIN rolling_return_characteristics USING (stock_id, trade_date)
WHERE year >= 2007
