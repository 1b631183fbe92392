-- Net operating assets and their two sides.
-- uses: report_terms
SELECT stock_id, period_end, operating_assets, operating_liabilities, noa
FROM report_terms WHERE NOT corrected
