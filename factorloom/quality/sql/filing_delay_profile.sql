-- Days from the end of each period to its reports.
-- uses: announcement_dates
SELECT period_end, count(*) AS n_reports, count(*) - count(reported_date) AS n_undated,
       count(*) FILTER (reported_date > CASE month(period_end)
           WHEN 3 THEN make_date(year(period_end), 4, 30)
           WHEN 6 THEN make_date(year(period_end), 8, 31)
           WHEN 9 THEN make_date(year(period_end), 10, 31)
           WHEN 12 THEN make_date(year(period_end) + 1, 4, 30)
       END) AS n_late,
       quantile_cont(reported_date - period_end, 0.5) AS median_delay,
       quantile_cont(reported_date - period_end, 0.9) AS p90_delay,
       CAST(max(reported_date - period_end) AS INT) AS max_delay
FROM announcement_dates GROUP BY period_end
