-- The non-null month-end characteristics in long form.
-- uses: month_end_panel
SELECT stock_id, month_start, weight, next_ret, characteristic, raw_value
FROM (SELECT *, if(size > 0, size, NULL) AS weight FROM month_end_panel)
UNPIVOT (raw_value FOR characteristic IN (
    * EXCLUDE (stock_id, month_start, trade_date, next_ret, weight)
))
