-- The consolidated rows of the four statements, stacked by column name.
SELECT table_name, seq, stkcd AS stock_id, accper AS period_end,
       if(isnan(a001101000), NULL, a001101000) AS monetary_funds,
       if(isnan(a001107000), NULL, a001107000) AS trading_assets,
       if(isnan(a001100000), NULL, a001100000) AS current_assets,
       if(isnan(a001000000), NULL, a001000000) AS total_assets,
       if(isnan(a002101000), NULL, a002101000) AS short_term_debt,
       if(isnan(a002107000), NULL, a002107000) AS notes_payable,
       if(isnan(a002113000), NULL, a002113000) AS taxes_payable,
       if(isnan(a002125000), NULL, a002125000) AS debt_due_1y,
       if(isnan(a002201000), NULL, a002201000) AS long_term_debt,
       if(isnan(a002100000), NULL, a002100000) AS current_liabilities,
       if(isnan(a002000000), NULL, a002000000) AS total_liabilities,
       if(isnan(a003200000), NULL, a003200000) AS minority_interest,
       if(isnan(a003000000), NULL, a003000000) AS total_equity,
       if(isnan(b002000000), NULL, b002000000) AS net_profit,
       if(isnan(c005001000), NULL, c005001000) AS cash_begin,
       if(isnan(c006000000), NULL, c006000000) AS cash_end,
       if(isnan(d000103000), NULL, d000103000) AS depreciation,
       if(isnan(d000104000), NULL, d000104000) AS amortization
FROM (
    SELECT 'balance_sheets' AS table_name, * FROM balance_sheets
    UNION ALL BY NAME SELECT 'income_statements' AS table_name, * FROM income_statements
    UNION ALL BY NAME SELECT 'cash_flows' AS table_name, * FROM cash_flows
    UNION ALL BY NAME SELECT 'cash_flows_indirect' AS table_name, * FROM cash_flows_indirect
)
WHERE typrep = 'A'
