-- Quarterly and twelve-month profits from year-to-date figures.
WITH ytd AS (
    SELECT stkcd, accper, nullif(if(isnan(b002000000), NULL, b002000000), 0) AS profit
    FROM income_statements
    WHERE typrep = 'A' AND strftime(accper, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31')
    QUALIFY seq = max(seq) OVER (PARTITION BY stkcd, accper)
)
SELECT t.stkcd AS stock_id, t.accper AS period_end, t.profit AS ytd_profit,
       if(month(t.accper) = 3, t.profit, t.profit - q.profit) AS quarter_profit,
       if(month(t.accper) = 12, t.profit, t.profit + d.profit - y.profit) AS trailing_profit
FROM ytd t
LEFT JOIN ytd q ON q.stkcd = t.stkcd AND q.accper = last_day(t.accper - INTERVAL 3 MONTH)
LEFT JOIN ytd d ON d.stkcd = t.stkcd AND d.accper = make_date(year(t.accper) - 1, 12, 31)
LEFT JOIN ytd y ON y.stkcd = t.stkcd AND y.accper = last_day(t.accper - INTERVAL 1 YEAR)
