-- Every imputed row with its own announcement date and that of the stock's previous slot.
-- uses: impute_fundamentals, announcement_dates
WITH dated AS (
    SELECT stock_id, period_end, variant, announce_date
    FROM impute_fundamentals JOIN announcement_dates USING (stock_id, period_end)
), slots AS (
    SELECT period_end, lag(period_end) OVER (ORDER BY period_end) AS previous_period
    FROM dated WHERE announce_date IS NOT NULL GROUP BY period_end
)
SELECT d.*, p.announce_date AS previous_date
FROM dated d
LEFT JOIN slots s ON s.period_end = d.period_end
LEFT JOIN (SELECT DISTINCT stock_id, period_end, announce_date FROM dated) p
    ON p.stock_id = d.stock_id AND p.period_end = s.previous_period
