-- Missed trading days, grouped by the day on which the stock next traded.
-- uses: stock_day_means, trading_calendar
WITH missed AS (
    SELECT s.stock_id, c.trade_date
    FROM (SELECT stock_id, min(trade_date) AS listed FROM stock_day_means GROUP BY stock_id) s
    JOIN trading_calendar c ON c.trade_date > s.listed
    EXCEPT
    SELECT stock_id, trade_date FROM stock_day_means
)
SELECT m.stock_id, min(m.trade_date) AS first_missed, max(m.trade_date) AS last_missed,
       CAST(count(*) AS INT) AS n_days, t.trade_date AS resumed_on
FROM missed m ASOF JOIN stock_day_means t ON m.stock_id = t.stock_id AND m.trade_date < t.trade_date
GROUP BY m.stock_id, t.trade_date
