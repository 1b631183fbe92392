-- Return statistics over the 20 trading days up to each stock's last return.
-- uses: stock_day_means, trading_calendar
SELECT stock_id, max(trade_date) AS last_date, CAST(count(*) AS INT) AS n_returns,
       if(count(*) >= 15, stddev_samp(ret), NULL) AS volatility,
       if(count(*) >= 15, max(ret), NULL) AS volatility_max,
       if(count(*) >= 15, product(1 + ret), NULL) AS reversal
FROM (
    SELECT * FROM stock_day_means JOIN trading_calendar USING (trade_date) WHERE ret IS NOT NULL
    QUALIFY day_no > max(day_no) OVER (PARTITION BY stock_id) - 20
)
GROUP BY stock_id
