-- Accruals and the changes they are made of.
-- uses: report_terms
SELECT stock_id, period_end, delta_ca, delta_cash, delta_cl, delta_std, delta_tp, dep_amort,
       accrual, accrual_component
FROM report_terms WHERE NOT corrected
