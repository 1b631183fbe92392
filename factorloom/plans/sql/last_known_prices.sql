-- Prices and market values, filled forward.
-- uses: newest_trades
SELECT stock_id, trade_date,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(float_cap_k IGNORE NULLS) OVER w AS float_cap_k,
       last_value(total_cap_k IGNORE NULLS) OVER w AS total_cap_k
FROM newest_trades WINDOW w AS (PARTITION BY stock_id ORDER BY trade_date)
