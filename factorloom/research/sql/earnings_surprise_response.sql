-- Abnormal returns regressed on standardized earnings surprises, by size group.
-- uses: trailing_year_profit, announcement_event_returns, investable_universe
WITH changes AS (
    SELECT q.stock_id, q.period_end, q.quarter_profit - p.quarter_profit AS change
    FROM trailing_year_profit q
    JOIN trailing_year_profit p
      ON p.stock_id = q.stock_id AND date_diff('month', p.period_end, q.period_end) = 12
), surprises AS (
    SELECT c.stock_id, c.period_end, c.change / stddev_samp(e.change) AS surprise
    FROM changes c
    JOIN changes e
      ON e.stock_id = c.stock_id AND date_diff('month', e.period_end, c.period_end) BETWEEN 3 AND 24
    GROUP BY c.stock_id, c.period_end, c.change
    HAVING c.change IS NOT NULL AND count(e.change) >= 4 AND stddev_samp(e.change) > 1
), sizes AS (
    SELECT stock_id, month_start + INTERVAL 1 MONTH AS event_month,
           CASE WHEN 10 * row_number() OVER ascending <= 3 * count(*) OVER w THEN 'small'
                WHEN 10 * row_number() OVER ascending > 7 * count(*) OVER w THEN 'big'
                ELSE 'middle' END AS size_group
    FROM investable_universe WHERE size > 0
    WINDOW w AS (PARTITION BY month_start), ascending AS (w ORDER BY size, stock_id)
), events AS (
    SELECT size_group, surprise, car_before, car_event, car_after
    FROM (SELECT *, date_trunc('month', effective_date) AS event_month FROM announcement_event_returns)
    JOIN surprises USING (stock_id, period_end)
    JOIN sizes USING (stock_id, event_month)
)
SELECT size_group, measure, count(*) AS n_events, regr_intercept(response, surprise) AS intercept,
       regr_slope(response, surprise) AS slope,
       if(min(response) < max(response), corr(response, surprise) ** 2, NULL) AS r_squared
FROM events UNPIVOT (response FOR measure IN (car_before, car_event, car_after))
GROUP BY size_group, measure
HAVING count(*) >= 3 AND min(surprise) < max(surprise)
