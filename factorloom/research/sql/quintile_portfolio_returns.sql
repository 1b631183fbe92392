-- What each quintile earns in the next month.
-- uses: quintile_members
SELECT month_start, characteristic, quintile, count(*) AS n_stocks, count(next_ret) AS n_returns,
       avg(next_ret) AS equal_ret,
       sum(next_ret * weight) / sum(weight) FILTER (next_ret IS NOT NULL) AS weighted_ret
FROM quintile_members GROUP BY month_start, characteristic, quintile
