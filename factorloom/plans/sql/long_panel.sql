-- The newest version of each stock-day in long form.
-- uses: latest_panel
SELECT stock_id, trade_date, characteristic, value
FROM latest_panel
UNPIVOT INCLUDE NULLS (value FOR characteristic IN (
    size, ep, bm, cp, roe, investment, accrual, accrual_component, noa, illiquidity, turnover,
    volatility, volatility_max, abnormal_turnover, reversal
))
