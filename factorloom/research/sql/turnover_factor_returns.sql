-- The daily return of low against high abnormal turnover.
-- uses: investable_universe, rolling_liquidity, stock_day_means
WITH signals AS (
    SELECT stock_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, abnormal_turnover
    FROM rolling_liquidity
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_id, month_start)
), members AS (
    SELECT stock_id, month_start, size,
           2 * row_number() OVER by_size <= count(*) OVER w AS small,
           CASE WHEN 10 * row_number() OVER by_signal <= 3 * count(*) OVER w THEN 'low'
                WHEN 10 * row_number() OVER by_signal > 7 * count(*) OVER w THEN 'high' END AS side
    FROM investable_universe JOIN signals USING (stock_id, month_start)
    WHERE investable AND abnormal_turnover IS NOT NULL
    WINDOW w AS (PARTITION BY month_start), by_size AS (w ORDER BY size, stock_id),
           by_signal AS (w ORDER BY abnormal_turnover, stock_id)
), held AS (
    SELECT trade_date, small, side, sum(d.ret * size) / sum(size) AS earned
    FROM members m
    JOIN stock_day_means d
        ON d.stock_id = m.stock_id
       AND date_trunc('month', d.trade_date) = m.month_start + INTERVAL 1 MONTH
    WHERE d.ret IS NOT NULL AND side IS NOT NULL GROUP BY ALL
)
SELECT trade_date, avg(earned) FILTER (side = 'low') AS low_ret,
       avg(earned) FILTER (side = 'high') AS high_ret, low_ret - high_ret AS pmo
FROM held GROUP BY trade_date
