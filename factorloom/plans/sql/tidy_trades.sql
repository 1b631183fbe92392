-- The trade rows of the sample years that fall on trading days.
-- uses: named_trades, trading_calendar
SELECT *, CAST(year(trade_date) AS INT) AS year
FROM named_trades
WHERE year(trade_date) BETWEEN 2005 AND 2024
  AND trade_date IN (SELECT trade_date FROM trading_calendar)
