-- Each complete report's date beside the previous period's.
-- uses: previous_announcements
SELECT DISTINCT * EXCLUDE (variant), (announce_date < previous_date) IS TRUE AS out_of_order
FROM previous_announcements
