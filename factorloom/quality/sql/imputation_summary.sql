-- Every amount before and after imputation.
-- uses: assemble_fundamentals, impute_fundamentals
WITH reported AS (
    FROM (SELECT * EXCLUDE (reported_date, year, month) FROM assemble_fundamentals)
    UNPIVOT INCLUDE NULLS (old FOR measure IN (* EXCLUDE (stock_id, period_end, variant)))
), imputed AS (
    SELECT *, true AS kept FROM impute_fundamentals
    UNPIVOT INCLUDE NULLS (new FOR measure IN (* EXCLUDE (stock_id, period_end, variant)))
)
SELECT CAST(year(period_end) AS INT) AS year, measure, count(*) AS n_rows,
       count(*) FILTER (kept IS NULL) AS n_dropped,
       count(*) FILTER (kept AND new IS NULL) AS n_missing,
       count(*) FILTER (old = new) AS n_reported,
       n_rows - n_dropped - n_missing - n_reported AS n_imputed
FROM reported LEFT JOIN imputed USING (stock_id, period_end, variant, measure)
GROUP BY year(period_end), measure
