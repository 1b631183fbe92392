-- Every holding on every day, added up to each quintile portfolio's net value.
-- uses: quintile_members, month_end_panel, stock_day_means, trading_calendar
WITH days AS (
    SELECT trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS held
    FROM trading_calendar WHERE year(trade_date) <= 2024
), bought AS (
    SELECT characteristic, quintile, stock_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS held,
           size / sum(size) OVER (PARTITION BY characteristic, quintile, month_start) AS weight
    FROM quintile_members
    JOIN (SELECT stock_id, month_start, size FROM month_end_panel) USING (stock_id, month_start)
    WHERE size > 0
), holdings AS (
    SELECT characteristic, quintile, stock_id, held, trade_date,
           weight * product(greatest(1 + coalesce(ret, 0), 0)) OVER (
               PARTITION BY characteristic, quintile, stock_id, held ORDER BY trade_date) AS worth
    FROM bought LEFT JOIN days USING (held) LEFT JOIN stock_day_means USING (stock_id, trade_date)
), drifted AS (
    SELECT characteristic, quintile, stock_id, CAST(held + INTERVAL 1 MONTH AS DATE) AS held,
           worth / nullif(sum(worth) OVER (PARTITION BY characteristic, quintile, held), 0) AS old
    FROM (SELECT characteristic, quintile, stock_id, held, last(worth ORDER BY trade_date) AS worth
          FROM holdings GROUP BY ALL)
), resets AS (
    SELECT characteristic, quintile, held, sum(abs(coalesce(weight, 0) - coalesce(old, 0))) AS moved
    FROM bought FULL JOIN drifted USING (characteristic, quintile, stock_id, held) GROUP BY ALL
), totals AS (
    SELECT characteristic, quintile, held, trade_date, sum(worth) AS worth FROM holdings GROUP BY ALL
), daily AS (
    SELECT characteristic, quintile, trade_date,
           coalesce(worth / nullif(lag(worth, 1, 1) OVER w, 0) - 1, 0) AS gross_ret,
           if(row_number() OVER w = 1, coalesce(moved, 0), 0) AS traded,
           (1 - 0.001 * traded) * (1 + gross_ret) - 1 AS net_ret
    FROM (SELECT characteristic, quintile, min(held) AS since FROM bought GROUP BY ALL)
    JOIN days ON held >= since
    LEFT JOIN totals USING (characteristic, quintile, held, trade_date)
    LEFT JOIN resets USING (characteristic, quintile, held)
    WINDOW w AS (PARTITION BY characteristic, quintile, held ORDER BY trade_date)
), chained AS (
    SELECT *, 1 - nav / greatest(max(nav) OVER (
        PARTITION BY characteristic, quintile ORDER BY trade_date), 1) AS drawdown
    FROM (SELECT *, product(1 + net_ret) OVER (
        PARTITION BY characteristic, quintile ORDER BY trade_date) AS nav FROM daily)
)
SELECT characteristic, quintile, trade_date,
       if(abs(gross_ret) <= 1e-9, 0, gross_ret) AS gross_ret,
       if(abs(traded) <= 1e-9, 0, traded) AS traded,
       if(abs(net_ret) <= 1e-9, 0, net_ret) AS net_ret,
       if(abs(nav) <= 1e-9, 0, nav) AS nav,
       if(abs(drawdown) <= 1e-9, 0, drawdown) AS drawdown
FROM chained
