-- The stored income statements after the downloads are merged in.
-- uses: ingest_income_csv
WITH stored AS (
    SELECT seq, stkcd AS stock_id, accper AS period_end, typrep AS report_type,
           if(isnan(b002000000), NULL, b002000000) AS previous_profit
    FROM income_statements QUALIFY seq = max(seq) OVER (PARTITION BY stkcd, accper, typrep)
), updates AS (
    SELECT * FROM ingest_income_csv WHERE problem IS NULL AND report_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, period_end, report_type ORDER BY file_id DESC, line_no DESC
    ) = 1
)
SELECT stock_id, period_end, report_type, previous_profit,
       if(file_id IS NULL, previous_profit, u.net_profit) AS net_profit,
       CASE WHEN seq IS NULL THEN 'inserted'
            WHEN file_id IS NULL OR u.net_profit IS NOT DISTINCT FROM previous_profit
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored FULL JOIN updates u USING (stock_id, period_end, report_type)
