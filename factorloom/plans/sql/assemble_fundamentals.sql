-- The announced reports of the sample period with their amounts.
-- uses: announcement_dates, merged_statements
SELECT stock_id, period_end, coalesce(m.variant, 1) AS variant, a.reported_date,
       CAST(year(period_end) AS INT) AS year, CAST(month(period_end) AS INT) AS month,
       m.* EXCLUDE (stock_id, period_end, variant)
FROM announcement_dates a
LEFT JOIN merged_statements m USING (stock_id, period_end)
WHERE period_end BETWEEN DATE '2004-01-01' AND DATE '2024-09-30'
