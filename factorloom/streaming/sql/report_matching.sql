-- Every pair of a dated announcement and a consolidated income statement of one report.
SELECT a.seq AS announcement_seq, i.seq AS statement_seq, stkcd AS stock_id, accper AS period_end,
       annodt AS reported_date, if(isnan(b002000000), NULL, b002000000) AS net_profit
FROM announcements a JOIN income_statements i USING (stkcd, accper)
WHERE annodt IS NOT NULL AND typrep = 'A'
