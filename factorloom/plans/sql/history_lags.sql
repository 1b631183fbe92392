-- Earlier amounts within each imputed history, by self-join on the shared period slots.
-- uses: imputed_histories, impute_fundamentals
WITH slots AS (
    SELECT period_end, row_number() OVER (ORDER BY period_end) AS slot
    FROM impute_fundamentals GROUP BY period_end
), cells AS (
    SELECT stock_id, cutoff, period_end, slot,
           avg(total_assets) AS total_assets, avg(current_assets) AS current_assets,
           avg(current_liabilities) AS current_liabilities, avg(debt_due_1y) AS debt_due_1y,
           avg(notes_payable) AS notes_payable, avg(taxes_payable) AS taxes_payable
    FROM imputed_histories JOIN slots USING (period_end)
    GROUP BY ALL
)
SELECT c.stock_id, c.cutoff, c.period_end,
       q.total_assets AS total_assets_lag1, y.total_assets AS total_assets_lag4,
       q.current_assets AS current_assets_lag1, q.current_liabilities AS current_liabilities_lag1,
       q.debt_due_1y AS debt_due_1y_lag1, q.notes_payable AS notes_payable_lag1,
       q.taxes_payable AS taxes_payable_lag1
FROM cells c
LEFT JOIN cells q
    ON q.stock_id = c.stock_id AND q.cutoff IS NOT DISTINCT FROM c.cutoff AND q.slot = c.slot - 1
LEFT JOIN cells y
    ON y.stock_id = c.stock_id AND y.cutoff IS NOT DISTINCT FROM c.cutoff AND y.slot = c.slot - 4
