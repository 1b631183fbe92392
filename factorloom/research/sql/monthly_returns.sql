-- Daily returns compounded by calendar month.
-- uses: stock_day_means
SELECT stock_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       CAST(count(*) AS INT) AS n_days,
       if(abs(product(1 + ret) - 1) <= 1e-12, 0, product(1 + ret) - 1) AS ret
FROM stock_day_means d WHERE d.ret IS NOT NULL GROUP BY stock_id, month_start
