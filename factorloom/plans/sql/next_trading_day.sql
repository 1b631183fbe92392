-- Every announcement row with the first trading day after it.
-- uses: trading_calendar
SELECT a.seq, a.stkcd AS stock_id, a.accper AS period_end, a.annodt AS reported_date,
       c.trade_date AS effective_date, CAST(c.trade_date - a.annodt AS INT) AS wait_days
FROM announcements a
ASOF LEFT JOIN trading_calendar c ON a.annodt < c.trade_date
