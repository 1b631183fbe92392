-- Every distinct trade row with the reason why the panel can or cannot use it.
-- uses: named_trades, trading_calendar
SELECT DISTINCT *,
       CASE WHEN year(trade_date) NOT BETWEEN 2005 AND 2024 THEN 'out_of_sample'
            WHEN trade_date NOT IN (SELECT trade_date FROM trading_calendar) THEN 'closed_day'
            ELSE 'accepted' END AS status
FROM named_trades
