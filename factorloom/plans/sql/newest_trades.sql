-- The newest version of every usable stock-day.
-- uses: tidy_trades
SELECT * FROM tidy_trades
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY received_at DESC) = 1
