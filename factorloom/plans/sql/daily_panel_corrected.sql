-- The corrected mode's panel.
-- uses: tidy_trades, asof_fundamentals, valuation_ratios, rolling_liquidity
-- uses: rolling_return_characteristics
SELECT t.*, f.* EXCLUDE (stock_id, trade_date), v.size, v.ep, v.bm, v.cp,
       l.illiquidity, l.turnover, r.volatility, r.volatility_max, l.abnormal_turnover,
       if(abs(r.reversal - 1) <= 1e-12, 0, r.reversal - 1) AS reversal
FROM tidy_trades t
JOIN asof_fundamentals f USING (stock_id, trade_date)
JOIN valuation_ratios v USING (stock_id, trade_date, received_at)
JOIN rolling_liquidity l USING (stock_id, trade_date)
JOIN rolling_return_characteristics r USING (stock_id, trade_date)
WHERE t.year >= 2007
