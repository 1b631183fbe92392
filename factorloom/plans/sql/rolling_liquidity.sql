-- Averaged turnover and price impact, each as row frames over its own dense grid.
-- uses: tidy_trades
WITH days AS (
    SELECT stock_id, trade_date,
           avg(traded_value / nullif(total_cap_k * 1000, 0)) AS rate,
           avg(abs(ret) / nullif(traded_value / 1000000, 0)) AS impact
    FROM tidy_trades GROUP BY ALL
), grid AS (
    SELECT s.stock_id, d.trade_date, n_rates, n_impacts, rate, impact
    FROM (SELECT DISTINCT stock_id FROM days) s
    CROSS JOIN (
        SELECT trade_date, count(rate) AS n_rates, count(impact) AS n_impacts
        FROM days GROUP BY trade_date
    ) d
    LEFT JOIN days ON days.stock_id = s.stock_id AND days.trade_date = d.trade_date
), rates AS (
    SELECT stock_id, trade_date,
           CASE WHEN count(rate) OVER yearly >= 120 THEN avg(rate) OVER yearly END AS usual,
           CASE WHEN count(rate) OVER recent >= 15 THEN avg(rate) OVER recent END AS lately
    FROM grid WHERE n_rates > 0
    WINDOW along AS (PARTITION BY stock_id ORDER BY trade_date),
           recent AS (along ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           yearly AS (along ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
), impacts AS (
    SELECT stock_id, trade_date,
           CASE WHEN count(impact) OVER w >= 15 THEN avg(impact) OVER w END AS illiquidity
    FROM grid WHERE n_impacts > 0
    WINDOW along AS (PARTITION BY stock_id ORDER BY trade_date),
           w AS (along ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT stock_id, trade_date, usual AS turnover, lately / nullif(usual, 0) AS abnormal_turnover,
       illiquidity
FROM days
LEFT JOIN rates USING (stock_id, trade_date)
LEFT JOIN impacts USING (stock_id, trade_date)
