-- Each stock's quintile per month and characteristic.
-- uses: month_end_values
SELECT *, CAST(ceil(5 * row_number() OVER ascending / count(*) OVER w) AS INT) AS quintile
FROM month_end_values
WINDOW w AS (PARTITION BY month_start, characteristic),
       ascending AS (w ORDER BY raw_value, stock_id)
QUALIFY count(*) OVER w >= 5
