-- How many input rows fail each rule.
-- uses: named_trades, trading_calendar
WITH sheets AS (
    SELECT stkcd, accper,
           if(isnan(a001000000), NULL, a001000000) AS assets,
           if(isnan(a002000000), NULL, a002000000) AS liabilities,
           if(isnan(a003000000), NULL, a003000000) AS equity
    FROM balance_sheets WHERE typrep = 'A'
)
SELECT 'trade_closed_day' AS rule, count(*) AS n_checked,
       count(*) FILTER (trade_date NOT IN (SELECT trade_date FROM trading_calendar)) AS n_failed
FROM named_trades
UNION ALL
SELECT 'trade_repeated', count(*), count(*) - count(DISTINCT (stock_id, trade_date))
FROM named_trades
UNION ALL
SELECT 'trade_bad_price', count(*), count(*) FILTER ((close > 0 AND total_cap_k > 0) IS NOT TRUE)
FROM named_trades
UNION ALL
SELECT 'trade_no_return', count(*), count(*) - count(ret) FROM named_trades
UNION ALL
SELECT 'announcement_repeated', count(*), count(*) - count(DISTINCT (stkcd, accper))
FROM announcements
UNION ALL
SELECT 'announcement_undated', count(*), count(*) - count(annodt) FROM announcements
UNION ALL
SELECT 'announcement_early', count(*), count(*) FILTER (annodt < accper) FROM announcements
UNION ALL
SELECT 'balance_no_total', count(*),
       count(*) FILTER ((assets <> 0 AND liabilities <> 0) IS NOT TRUE)
FROM sheets
UNION ALL
SELECT 'balance_unbalanced', count(*), count(*) FILTER (abs(assets - (liabilities + equity)) > 1)
FROM sheets
UNION ALL
SELECT 'balance_unannounced', (SELECT count(*) FROM sheets), count(*)
FROM sheets ANTI JOIN announcements USING (stkcd, accper)
