-- Every stock with a return on every date with a return.
-- uses: stock_day_means
WITH cells AS (SELECT stock_id, trade_date, ret FROM stock_day_means WHERE ret IS NOT NULL)
SELECT s.stock_id, d.trade_date, d.slot_no, c.ret
FROM (SELECT DISTINCT stock_id FROM cells) s
CROSS JOIN (
    SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS INT) AS slot_no
    FROM cells GROUP BY trade_date
) d
LEFT JOIN cells c ON c.stock_id = s.stock_id AND c.trade_date = d.trade_date
