-- The versions of each stock-day, averaged.
-- uses: tidy_trades
SELECT stock_id, trade_date, count(*) AS n_rows, count(DISTINCT received_at) AS n_versions,
       if(abs(avg(close)) <= 1e-12, 0, avg(close)) AS close,
       if(abs(avg(traded_value)) <= 1e-12, 0, avg(traded_value)) AS traded_value,
       if(abs(avg(float_cap_k)) <= 1e-12, 0, avg(float_cap_k)) AS float_cap_k,
       if(abs(avg(total_cap_k)) <= 1e-12, 0, avg(total_cap_k)) AS total_cap_k,
       if(abs(avg(ret)) <= 1e-12, 0, avg(ret)) AS ret,
       min(ret) AS ret_low, max(ret) AS ret_high
FROM tidy_trades GROUP BY stock_id, trade_date
