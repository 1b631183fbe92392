-- The slope on the market over 250 slots, as a row frame over the dense grid.
-- uses: dense_return_grid, market_returns, stock_day_means
WITH pairs AS (
    SELECT stock_id, trade_date, slot_no, ret, if(ret IS NULL, NULL, weighted_ret) AS market
    FROM dense_return_grid JOIN market_returns USING (trade_date)
), rolled AS (
    SELECT stock_id, trade_date, count(market) OVER w AS n,
           CASE WHEN count(market) OVER w >= 120 AND min(market) OVER w < max(market) OVER w
                THEN regr_slope(ret, market) OVER w END AS beta
    FROM pairs
    WINDOW w AS (PARTITION BY stock_id ORDER BY slot_no ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT stock_id, trade_date, CAST(coalesce(n, 0) AS INT) AS n_pairs, beta
FROM stock_day_means LEFT JOIN rolled USING (stock_id, trade_date)
