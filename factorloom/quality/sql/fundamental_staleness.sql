-- The age of the most recently matched report, by month.
-- uses: point_in_time_fundamentals
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*) AS n_days,
       count(*) - count(age) AS n_without, count(*) FILTER (age > 365) AS n_stale,
       avg(age) AS mean_age, CAST(max(age) AS INT) AS max_age
FROM (
    SELECT d.trade_date, d.trade_date - m.period_end AS age
    FROM point_in_time_fundamentals d
    ASOF LEFT JOIN (SELECT * FROM point_in_time_fundamentals WHERE period_end IS NOT NULL) m
        ON m.stock_id = d.stock_id AND d.trade_date >= m.trade_date
)
GROUP BY month_start
