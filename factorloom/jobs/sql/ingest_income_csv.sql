-- The income lines with their first problem.
-- uses: download_lines
SELECT file_id, line_no, stock_id, period_end, report_type, net_profit,
       CASE WHEN stock_id IS NULL THEN 'bad_stock'
            WHEN period_end IS NULL THEN 'bad_period'
            WHEN amount IS NOT NULL AND net_profit IS NULL THEN 'bad_amount' END AS problem
FROM download_lines WHERE dataset = 'income'
