-- The finite characteristics of each stock-day, with inexact ones given to twelve decimals.
-- uses: latest_panel
SELECT * REPLACE (
    round(investment, 12) AS investment, round(volatility, 12) AS volatility,
    round(volatility_max, 12) AS volatility_max,
    round(abnormal_turnover, 12) AS abnormal_turnover, round(reversal, 12) AS reversal
)
FROM (
    SELECT stock_id, trade_date,
           if(isfinite(size), size, NULL) AS size,
           if(isfinite(ep), ep, NULL) AS ep,
           if(isfinite(bm), bm, NULL) AS bm,
           if(isfinite(cp), cp, NULL) AS cp,
           if(isfinite(roe), roe, NULL) AS roe,
           if(isfinite(investment), investment, NULL) AS investment,
           if(isfinite(accrual), accrual, NULL) AS accrual,
           if(isfinite(accrual_component), accrual_component, NULL) AS accrual_component,
           if(isfinite(noa), noa, NULL) AS noa,
           if(isfinite(illiquidity), illiquidity, NULL) AS illiquidity,
           if(isfinite(turnover), turnover, NULL) AS turnover,
           volatility, volatility_max, abnormal_turnover, reversal
    FROM latest_panel
)
