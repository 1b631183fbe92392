-- Corrected statements by table and fiscal year.
WITH statements AS (
    SELECT 'balance_sheets' AS table_name, * FROM balance_sheets
    UNION ALL BY NAME SELECT 'income_statements' AS table_name, * FROM income_statements
    UNION ALL BY NAME SELECT 'cash_flows' AS table_name, * FROM cash_flows
    UNION ALL BY NAME SELECT 'cash_flows_indirect' AS table_name, * FROM cash_flows_indirect
), noticed AS (
    SELECT table_name, accper, ifcorrect = 1 AS corrected,
           list_min([
               try_cast(piece AS DATE) FOR piece IN string_split(declaredate, ',')
               IF regexp_full_match(piece, '\d{4}-\d{2}-\d{2}') AND piece >= '0001'
           ]) AS notice
    FROM statements WHERE typrep = 'A'
)
SELECT table_name, CAST(year(accper) AS INT) AS year, count(*) AS n_rows,
       count(*) FILTER (corrected) AS n_corrected,
       count(*) FILTER (corrected AND notice IS NULL) AS n_undated,
       count(*) FILTER (corrected AND notice <= last_day(accper + INTERVAL 4 MONTH)) AS n_quick,
       n_quick / n_rows AS quick_share
FROM noticed GROUP BY table_name, year(accper)
