-- The first announcement of each report, dated by the legal deadline if need be.
SELECT stock_id, period_end, reported_date,
       coalesce(reported_date, deadline) AS announce_date,
       reported_date IS NULL AND deadline IS NOT NULL AS imputed
FROM (
    SELECT stkcd AS stock_id, accper AS period_end, annodt AS reported_date,
           CASE month(accper)
               WHEN 3 THEN make_date(year(accper), 4, 30)
               WHEN 6 THEN make_date(year(accper), 8, 31)
               WHEN 9 THEN make_date(year(accper), 10, 31)
               WHEN 12 THEN make_date(year(accper) + 1, 4, 30)
           END AS deadline
    FROM announcements
    QUALIFY row_number() OVER (PARTITION BY stkcd, accper ORDER BY seq) = 1
)
