-- The daily report values of the two modes, compared.
-- uses: point_in_time_fundamentals, asof_fundamentals
WITH both_modes AS (
    SELECT false AS corrected, * FROM point_in_time_fundamentals
    UNION ALL SELECT true, * FROM asof_fundamentals
), pairs AS (
    SELECT trade_date, measure,
           max(value) FILTER (NOT corrected) AS old, max(value) FILTER (corrected) AS new
    FROM both_modes
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        recurring_profit, book_equity, cash_end, cash_begin, roe, investment, accrual,
        accrual_component, noa
    ))
    GROUP BY stock_id, trade_date, measure
)
SELECT CAST(year(trade_date) AS INT) AS year, measure, count(*) AS n_days,
       count(new) FILTER (old IS NULL) AS n_gained,
       count(old) FILTER (new IS NULL) AS n_lost,
       count(*) FILTER (CASE
           WHEN isinf(old) OR isinf(new) THEN old <> new
           ELSE abs(old - new) > 1e-6 * greatest(abs(old), abs(new))
       END) AS n_changed,
       n_days - n_gained - n_lost - n_changed AS n_same
FROM pairs GROUP BY year(trade_date), measure
