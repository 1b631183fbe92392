-- Each day's ten highest earnings yields.
-- uses: latest_panel
SELECT trade_date, CAST(row_number() OVER best_first AS INT) AS rank_no, stock_id, ep, bm, size
FROM latest_panel WHERE isfinite(ep) AND ep > 0 AND traded_value > 0
WINDOW best_first AS (PARTITION BY trade_date ORDER BY ep DESC, stock_id)
QUALIFY rank_no <= 10
