-- Abnormal returns around the day on which each dated report takes effect.
-- uses: announcement_dates, trading_calendar, stock_day_means, market_returns
WITH reports AS (
    SELECT stock_id, period_end, trade_date AS effective_date, day_no AS event_no
    FROM announcement_dates a ASOF JOIN trading_calendar c ON a.reported_date < c.trade_date
), abnormal AS (
    SELECT stock_id, day_no, ret - equal_ret AS excess
    FROM stock_day_means
    JOIN market_returns USING (trade_date)
    JOIN trading_calendar USING (trade_date)
), sums AS (
    SELECT r.stock_id, period_end, effective_date, CAST(count(excess) AS INT) AS n_days,
           sum(excess) FILTER (day_no < event_no) AS earlier,
           sum(excess) FILTER (day_no = event_no) AS same_day,
           sum(excess) FILTER (day_no > event_no) AS later
    FROM reports r
    LEFT JOIN abnormal a ON a.stock_id = r.stock_id AND abs(day_no - event_no) <= 20
    WHERE year(effective_date) BETWEEN 2005 AND 2024
    GROUP BY ALL
)
SELECT stock_id, period_end, effective_date, n_days,
       if(abs(earlier) <= 1e-12, 0, earlier) AS car_before,
       if(abs(same_day) <= 1e-12, 0, same_day) AS car_event,
       if(abs(later) <= 1e-12, 0, later) AS car_after
FROM sums
