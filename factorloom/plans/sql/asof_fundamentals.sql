-- The corrected mode's report values on every stock-day.
-- uses: stock_day_means, quarterly_factors_corrected, trading_calendar
WITH effective AS (
    SELECT f.*, c.trade_date AS effective_date
    FROM quarterly_factors_corrected f
    ASOF JOIN trading_calendar c ON f.announce_date < c.trade_date
    QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_id, c.trade_date)
), carried AS (
    SELECT stock_id, period_end, announce_date, month, effective_date,
           last_value(recurring_profit IGNORE NULLS) OVER w AS recurring_profit,
           last_value(book_equity IGNORE NULLS) OVER w AS book_equity,
           last_value(cash_end IGNORE NULLS) OVER w AS cash_end,
           last_value(cash_begin IGNORE NULLS) OVER w AS cash_begin,
           last_value(roe IGNORE NULLS) OVER w AS roe,
           last_value(investment IGNORE NULLS) OVER w AS investment,
           last_value(accrual IGNORE NULLS) OVER w AS accrual,
           last_value(accrual_component IGNORE NULLS) OVER w AS accrual_component,
           last_value(noa IGNORE NULLS) OVER w AS noa
    FROM effective
    WINDOW w AS (PARTITION BY stock_id ORDER BY effective_date)
)
SELECT d.stock_id, d.trade_date, r.* EXCLUDE (stock_id)
FROM stock_day_means d
ASOF LEFT JOIN carried r ON r.stock_id = d.stock_id AND d.trade_date >= r.effective_date
