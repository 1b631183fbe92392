-- The default mode's factors by the trading day on which they take effect.
-- uses: quarterly_factors, trading_calendar
SELECT f.*, c.trade_date AS effective_date
FROM quarterly_factors f ASOF JOIN trading_calendar c ON f.announce_date < c.trade_date
QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_id, c.trade_date)
