-- The first rule that loses each announced report.
-- uses: announcement_dates, assemble_fundamentals, previous_announcements, resolve_report_order
-- uses: effective_reports, trading_calendar, stock_day_means
SELECT stock_id, period_end,
       CASE
           WHEN s.variant IS NULL THEN 'out_of_sample'
           WHEN p.early IS NULL THEN 'missing_amounts'
           WHEN p.early THEN 'out_of_order'
           WHEN r.variant IS NULL THEN 'same_announce_date'
           WHEN year(period_end) < 2005 THEN 'warm_up'
           WHEN (r.announce_date < (SELECT max(trade_date) FROM trading_calendar)) IS NOT TRUE
               THEN 'no_effective_date'
           WHEN e.effective_date IS NULL THEN 'same_effective_date'
           WHEN year(e.effective_date) <> year(period_end) THEN 'year_mismatch'
           WHEN NOT EXISTS (
               SELECT 1 FROM stock_day_means t
               WHERE t.stock_id = e.stock_id AND t.trade_date = e.effective_date
           ) THEN 'no_trade'
           ELSE 'visible'
       END AS fate
FROM announcement_dates
LEFT JOIN (SELECT * FROM assemble_fundamentals WHERE variant = 1) s USING (stock_id, period_end)
LEFT JOIN (
    SELECT DISTINCT stock_id, period_end, (announce_date < previous_date) IS TRUE AS early
    FROM previous_announcements
) p USING (stock_id, period_end)
LEFT JOIN resolve_report_order r USING (stock_id, period_end)
LEFT JOIN effective_reports e USING (stock_id, period_end)
