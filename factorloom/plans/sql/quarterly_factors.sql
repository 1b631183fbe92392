-- The default mode's factors per report.
-- uses: report_terms
SELECT stock_id, period_end, announce_date, year, month, recurring_profit, book_equity,
       cash_end, cash_begin, roe, investment, accrual, accrual_component, noa
FROM report_terms WHERE NOT corrected AND year >= 2005
