-- The reports that count when some come out of order or on the same day.
-- uses: previous_announcements
SELECT * FROM previous_announcements
WHERE (announce_date < previous_date) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY stock_id, announce_date ORDER BY period_end DESC, variant DESC
) = 1
