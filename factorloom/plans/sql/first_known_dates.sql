-- The first dated announcement row of each report.
SELECT stkcd AS stock_id, accper AS period_end, seq, annodt AS reported_date
FROM announcements WHERE annodt IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY stkcd, accper)
