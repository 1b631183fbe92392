-- Residuals of each z-score on log size.
-- uses: standardized_characteristics, month_end_panel
WITH fitted AS (
    SELECT stock_id, month_start, characteristic,
           z_score - avg(z_score) OVER w
               - regr_slope(z_score, ln(size)) OVER w * (ln(size) - avg(ln(size)) OVER w) AS rest
    FROM standardized_characteristics JOIN month_end_panel USING (stock_id, month_start)
    WHERE characteristic <> 'size' AND z_score IS NOT NULL AND size > 0
    WINDOW w AS (PARTITION BY month_start, characteristic)
    QUALIFY count(*) OVER w >= 3 AND min(size) OVER w < max(size) OVER w
)
SELECT * EXCLUDE (rest), if(abs(rest) < 1e-12, 0, rest) AS neutral_score FROM fitted
