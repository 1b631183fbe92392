-- The days on which each report was its stock's newest public one.
-- uses: announcement_dates, trading_calendar
WITH reports AS (
    SELECT stock_id, period_end, announce_date, trade_date AS valid_from
    FROM (SELECT * FROM announcement_dates WHERE announce_date IS NOT NULL) a
    ASOF JOIN trading_calendar c ON a.announce_date < c.trade_date
)
SELECT *, lead(valid_from) OVER (PARTITION BY stock_id ORDER BY valid_from) AS valid_to
FROM reports r
WHERE NOT EXISTS (
    SELECT 1 FROM reports later
    WHERE later.stock_id = r.stock_id AND later.period_end > r.period_end
      AND later.valid_from <= r.valid_from
)
