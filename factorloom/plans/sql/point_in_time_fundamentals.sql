-- The default mode's report values on every stock-day.
-- uses: stock_day_means, effective_reports
SELECT d.stock_id, d.trade_date, r.period_end, r.announce_date, r.month, r.effective_date,
       last_value(r.recurring_profit IGNORE NULLS) OVER w AS recurring_profit,
       last_value(r.book_equity IGNORE NULLS) OVER w AS book_equity,
       last_value(r.cash_end IGNORE NULLS) OVER w AS cash_end,
       last_value(r.cash_begin IGNORE NULLS) OVER w AS cash_begin,
       last_value(r.roe IGNORE NULLS) OVER w AS roe,
       last_value(r.investment IGNORE NULLS) OVER w AS investment,
       last_value(r.accrual IGNORE NULLS) OVER w AS accrual,
       last_value(r.accrual_component IGNORE NULLS) OVER w AS accrual_component,
       last_value(r.noa IGNORE NULLS) OVER w AS noa
FROM stock_day_means d
LEFT JOIN effective_reports r
    ON r.stock_id = d.stock_id AND r.effective_date = d.trade_date AND r.year = year(d.trade_date)
WINDOW w AS (PARTITION BY d.stock_id ORDER BY d.trade_date)
