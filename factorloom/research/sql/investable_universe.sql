-- Regularly traded stocks outside the smallest 30 percent.
-- uses: tidy_trades, stock_day_means, trading_calendar
WITH months AS (
    SELECT stock_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           1000 * float_cap_k AS size
    FROM tidy_trades
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, month_start ORDER BY trade_date DESC, received_at DESC
    ) = 1
), ends AS (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month_start, max(day_no) AS end_no
    FROM trading_calendar GROUP BY month_start
), activity AS (
    SELECT m.stock_id, month_start, size,
           CAST(count(*) FILTER (day_no > end_no - 20) AS INT) AS days_20,
           CAST(count(*) AS INT) AS days_250,
           (size > 0 AND days_20 >= 15 AND days_250 >= 120) IS TRUE AS eligible
    FROM months m JOIN ends USING (month_start)
    JOIN (SELECT stock_id, day_no FROM stock_day_means JOIN trading_calendar USING (trade_date)) d
        ON d.stock_id = m.stock_id AND d.day_no BETWEEN end_no - 249 AND end_no
    GROUP BY m.stock_id, month_start, size
)
SELECT * EXCLUDE (eligible),
       CAST(if(eligible, row_number() OVER by_size, NULL) AS INT) AS size_rank,
       eligible AND 10 * row_number() OVER by_size > 3 * count(*) OVER peers AS investable
FROM activity
WINDOW peers AS (PARTITION BY month_start, eligible), by_size AS (peers ORDER BY size, stock_id)
