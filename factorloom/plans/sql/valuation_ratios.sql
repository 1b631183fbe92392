-- Size and valuation ratios of each version of a stock-day, from the corrected report values.
-- uses: tidy_trades, asof_fundamentals
SELECT stock_id, trade_date, received_at, period_end,
       float_cap_k * 1000 AS size,
       nullif(recurring_profit / cap, 'NaN') AS ep,
       nullif(book_equity / cap, 'NaN') AS bm,
       nullif((cash_end - cash_begin) / cap, 'NaN') AS cp
FROM (SELECT DISTINCT *, total_cap_k * 1000 AS cap FROM tidy_trades)
JOIN asof_fundamentals USING (stock_id, trade_date)
