-- Trailing return statistics, as row frames over the dense grid.
-- uses: stock_day_means, dense_return_grid
WITH rolled AS (
    SELECT stock_id, trade_date,
           CASE WHEN count(ret) OVER recent >= 15 THEN stddev_samp(ret) OVER recent END AS sd,
           CASE WHEN count(ret) OVER recent >= 15 THEN max(ret) OVER recent END AS top,
           CASE WHEN count(ret) OVER lagged >= 120 THEN avg(ret) OVER lagged END AS mean,
           CASE WHEN count(ret) OVER recent >= 15 THEN product(1 + ret) OVER recent END AS growth
    FROM dense_return_grid
    WINDOW along AS (PARTITION BY stock_id ORDER BY slot_no),
           recent AS (along ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           lagged AS (along ROWS BETWEEN 269 PRECEDING AND 20 PRECEDING)
)
SELECT stock_id, trade_date,
       if(abs(sd) <= 1e-12, 0, sd) AS volatility,
       if(abs(top) <= 1e-12, 0, top) AS volatility_max,
       if(abs(mean) <= 1e-12, 0, mean) AS abnormal_turnover,
       if(abs(growth) <= 1e-12, 0, growth) AS reversal
FROM stock_day_means LEFT JOIN rolled USING (stock_id, trade_date)
