-- The trade feed by hour of delivery.
-- uses: named_trades
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (CAST(received_at AS DATE) > trade_date) AS n_late,
       count(*) - count(ret) AS n_no_return,
       CAST(max(CAST(received_at AS DATE) - trade_date) AS INT) AS max_delay
FROM named_trades GROUP BY hour_start
