-- Rank correlations of the characteristics with next month's return.
-- uses: month_end_values
WITH ranked AS (
    SELECT month_start, characteristic,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM month_end_values WHERE next_ret IS NOT NULL
    WINDOW by_value AS (PARTITION BY month_start, characteristic ORDER BY raw_value),
           by_return AS (PARTITION BY month_start, characteristic ORDER BY next_ret)
)
SELECT month_start, characteristic, count(*) AS n_stocks,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN if(abs(corr(x, y)) < 1e-12, 0, corr(x, y)) END AS rank_ic
FROM ranked GROUP BY month_start, characteristic HAVING count(*) >= 3
