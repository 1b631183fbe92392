-- Every characteristic of every panel row, in long form.
-- uses: daily_panel
SELECT year, characteristic, value
FROM daily_panel
UNPIVOT INCLUDE NULLS (value FOR characteristic IN (
    size, ep, bm, cp, roe, investment, accrual, accrual_component, noa, illiquidity, turnover,
    volatility, volatility_max, abnormal_turnover, reversal
))
