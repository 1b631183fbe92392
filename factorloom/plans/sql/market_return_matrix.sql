-- Equal-weighted returns by date and market.
-- uses: tidy_trades
WITH stocks AS (
    SELECT trade_date, stock_id, if(market_type IN (1, 4, 16, 32, 64), market_type, 0) AS market,
           avg(ret) AS ret
    FROM tidy_trades WHERE ret IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT trade_date, market, if(abs(avg(ret)) <= 1e-12, 0, avg(ret)) AS ret
    FROM stocks GROUP BY trade_date, market
)
SELECT trade_date,
       max(ret) FILTER (market = 1) AS market_1, max(ret) FILTER (market = 4) AS market_4,
       max(ret) FILTER (market = 16) AS market_16, max(ret) FILTER (market = 32) AS market_32,
       max(ret) FILTER (market = 64) AS market_64, max(ret) FILTER (market = 0) AS market_other
FROM cells GROUP BY trade_date
