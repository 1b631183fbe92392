-- The days on which any of the five markets is open.
SELECT clddt AS trade_date,
       CAST(row_number() OVER (ORDER BY clddt) AS INT) AS day_no,
       CAST(count(DISTINCT markettype) AS INT) AS open_markets
FROM market_calendar
WHERE state = 'O' AND markettype IN (1, 4, 16, 32, 64)
GROUP BY clddt
