-- All quarterly formulas over the reports that count, in both modes.
-- uses: imputed_histories, history_lags, resolve_report_order
WITH own_date AS (
    SELECT * FROM imputed_histories WHERE cutoff = announce_date
    QUALIFY variant = max(variant) OVER (PARTITION BY stock_id, period_end)
), counted AS (
    SELECT false AS corrected, h.*
    FROM imputed_histories h JOIN resolve_report_order USING (stock_id, period_end, variant)
    WHERE cutoff IS NULL
    UNION ALL
    SELECT true, r.* FROM own_date r
    WHERE NOT EXISTS (
        SELECT 1 FROM own_date later
        WHERE later.stock_id = r.stock_id AND later.period_end > r.period_end
          AND later.announce_date <= r.announce_date
    )
)
SELECT r.corrected, r.stock_id, r.period_end, r.announce_date,
       CAST(year(r.period_end) AS INT) AS year, CAST(month(r.period_end) AS INT) AS month,
       cash_end, cash_begin,
       net_profit - nonrecurring AS recurring_profit,
       total_equity - minority_interest AS book_equity,
       nullif(recurring_profit / book_equity, 'NaN') AS roe,
       nullif(total_assets / total_assets_lag4, 'NaN') - 1 AS investment,
       current_assets - current_assets_lag1 AS delta_ca,
       cash_end - cash_begin AS delta_cash,
       current_liabilities - current_liabilities_lag1 AS delta_cl,
       (debt_due_1y + notes_payable) - (debt_due_1y_lag1 + notes_payable_lag1) AS delta_std,
       taxes_payable - taxes_payable_lag1 AS delta_tp,
       depreciation + amortization AS dep_amort,
       (delta_ca - delta_cash) - (delta_cl - delta_std - delta_tp) - dep_amort AS accrual,
       nullif(2 * accrual / (total_assets_lag4 + total_assets), 'NaN') AS accrual_component,
       total_assets - monetary_funds - trading_assets AS operating_assets,
       total_assets - short_term_debt - long_term_debt - total_equity AS operating_liabilities,
       nullif((operating_assets - operating_liabilities) / total_assets_lag1, 'NaN') AS noa
FROM counted r
JOIN history_lags l
    ON l.stock_id = r.stock_id AND l.period_end = r.period_end
   AND l.cutoff IS NOT DISTINCT FROM r.cutoff
