-- The two-by-three sort on size and earnings yield.
-- uses: month_end_panel, investable_universe
SELECT stock_id, month_start, size, ep,
       if(2 * row_number() OVER by_size <= count(*) OVER w, 'small', 'big') AS size_group,
       CASE WHEN 10 * row_number() OVER by_ep <= 3 * count(*) OVER w THEN 'low'
            WHEN 10 * row_number() OVER by_ep > 7 * count(*) OVER w THEN 'high'
            ELSE 'middle' END AS ep_group
FROM month_end_panel
SEMI JOIN (SELECT * FROM investable_universe WHERE investable) USING (stock_id, month_start)
WHERE ep IS NOT NULL
WINDOW w AS (PARTITION BY month_start),
       by_size AS (w ORDER BY size, stock_id), by_ep AS (w ORDER BY ep, stock_id)
