-- The announcement lines; the first readable one of each report is kept.
-- uses: download_lines
SELECT file_id, line_no, stock_id, period_end, reported_date,
       CASE WHEN rejected THEN 'rejected'
            WHEN row_number() OVER in_order = 1 THEN 'kept'
            ELSE 'repeated' END AS status
FROM (
    SELECT *, stock_id IS NULL OR period_end IS NULL
                  OR (published IS NOT NULL AND reported_date IS NULL) AS rejected
    FROM download_lines WHERE dataset = 'announcements'
)
WINDOW in_order AS (PARTITION BY stock_id, period_end, rejected ORDER BY file_id, line_no)
