-- The daily market, size and value factors.
-- uses: size_ep_portfolios, stock_day_means
WITH held AS (
    SELECT trade_date, size_group, ep_group, count(*) AS n, sum(ret * size) AS gain,
           sum(size) AS stake
    FROM size_ep_portfolios p
    JOIN stock_day_means d
        ON d.stock_id = p.stock_id
       AND date_trunc('month', d.trade_date) = p.month_start + INTERVAL 1 MONTH
    WHERE ret IS NOT NULL GROUP BY ALL
)
SELECT trade_date, CAST(sum(n) AS BIGINT) AS n_stocks, sum(gain) / sum(stake) AS mkt,
       avg(gain / stake) FILTER (size_group = 'small')
           - avg(gain / stake) FILTER (size_group = 'big') AS smb,
       avg(gain / stake) FILTER (ep_group = 'high')
           - avg(gain / stake) FILTER (ep_group = 'low') AS vmg
FROM held GROUP BY trade_date
