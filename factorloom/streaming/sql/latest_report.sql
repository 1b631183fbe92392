-- Each stock's newest announced report.
-- uses: announcement_dates
SELECT stock_id, period_end, announce_date, count(*) OVER (PARTITION BY stock_id) AS n_periods
FROM announcement_dates QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_id)
