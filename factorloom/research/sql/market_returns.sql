-- The market's return, weighted equally and by each stock's last earlier value.
-- uses: stock_day_means
WITH market AS (
    SELECT d.trade_date, count(*) AS n_stocks, avg(d.ret) AS plain,
           sum(d.ret * w.float_cap_k) / sum(w.float_cap_k) AS weighted
    FROM (SELECT * FROM stock_day_means WHERE ret IS NOT NULL) d
    ASOF LEFT JOIN (SELECT * FROM stock_day_means WHERE float_cap_k > 0) w
        ON w.stock_id = d.stock_id AND d.trade_date > w.trade_date
    GROUP BY d.trade_date
)
SELECT trade_date, n_stocks, if(abs(plain) <= 1e-12, 0, plain) AS equal_ret,
       if(abs(weighted) <= 1e-12, 0, weighted) AS weighted_ret
FROM market
