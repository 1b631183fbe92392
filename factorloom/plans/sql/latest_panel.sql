-- The newest version of each stock-day in the panel.
-- uses: daily_panel
SELECT * FROM daily_panel
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY received_at DESC) = 1
