-- Imputation over each stock's whole history (null cutoff), and over the part of it that was
-- public on each of the stock's announcement dates.
-- uses: assemble_fundamentals, announcement_dates
WITH dated AS (
    SELECT f.* EXCLUDE (reported_date, year, month), a.announce_date
    FROM assemble_fundamentals f JOIN announcement_dates a USING (stock_id, period_end)
), histories AS (
    SELECT CAST(NULL AS DATE) AS cutoff, * FROM dated
    UNION ALL
    SELECT c.cutoff, d.*
    FROM (SELECT DISTINCT stock_id, announce_date AS cutoff FROM dated) c
    JOIN dated d ON d.stock_id = c.stock_id AND d.announce_date <= c.cutoff
), assets AS (
    SELECT * REPLACE (last_value(nullif(total_assets, 0) IGNORE NULLS) OVER w AS total_assets)
    FROM histories
    WINDOW w AS (PARTITION BY stock_id, cutoff ORDER BY period_end, variant)
), liabilities AS (
    SELECT * REPLACE (
        last_value(nullif(total_liabilities, 0) IGNORE NULLS) OVER w AS total_liabilities
    )
    FROM assets WHERE total_assets IS NOT NULL
    WINDOW w AS (PARTITION BY stock_id, cutoff ORDER BY period_end, variant)
), profit AS (
    SELECT * REPLACE (last_value(nullif(net_profit, 0) IGNORE NULLS) OVER w AS net_profit)
    FROM liabilities WHERE total_liabilities IS NOT NULL
    WINDOW w AS (PARTITION BY stock_id, cutoff ORDER BY period_end, variant)
), cash AS (
    SELECT * REPLACE (
        last_value(cash_begin IGNORE NULLS) OVER w AS cash_begin,
        last_value(cash_end IGNORE NULLS) OVER w AS cash_end
    )
    FROM profit WHERE net_profit IS NOT NULL
    WINDOW w AS (PARTITION BY stock_id, cutoff ORDER BY period_end, variant)
)
SELECT * REPLACE (
    coalesce(monetary_funds, 0) AS monetary_funds,
    coalesce(trading_assets, 0) AS trading_assets,
    coalesce(current_assets, 0) AS current_assets,
    coalesce(short_term_debt, 0) AS short_term_debt,
    coalesce(notes_payable, 0) AS notes_payable,
    coalesce(taxes_payable, 0) AS taxes_payable,
    coalesce(debt_due_1y, 0) AS debt_due_1y,
    coalesce(long_term_debt, 0) AS long_term_debt,
    coalesce(current_liabilities, 0) AS current_liabilities,
    coalesce(minority_interest, 0) AS minority_interest,
    coalesce(depreciation, 0) AS depreciation,
    coalesce(amortization, 0) AS amortization,
    coalesce(nonrecurring, 0) AS nonrecurring
)
FROM cash WHERE cash_begin IS NOT NULL AND cash_end IS NOT NULL
