-- The filled cells of the return grid, with their places in blocks of 64 stocks.
-- uses: dense_return_grid
SELECT stock_id, trade_date,
       CAST((dense_rank() OVER (ORDER BY stock_id) - 1) // 64 + 1 AS INT) AS block_no,
       CAST((dense_rank() OVER (ORDER BY stock_id) - 1) % 64 + 1 AS INT) AS column_no,
       slot_no AS row_no, ret
FROM dense_return_grid WHERE ret IS NOT NULL
