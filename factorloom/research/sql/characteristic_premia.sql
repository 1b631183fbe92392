-- Mean monthly slopes with standard errors that allow for four months of serial correlation.
-- uses: standardized_characteristics, month_end_panel
WITH slopes AS (
    SELECT characteristic, month_start, regr_slope(next_ret, z_score) AS slope,
           avg(slope) OVER (PARTITION BY characteristic) AS premium,
           count(*) OVER (PARTITION BY characteristic) AS n_months
    FROM standardized_characteristics JOIN month_end_panel USING (stock_id, month_start)
    WHERE z_score IS NOT NULL AND next_ret IS NOT NULL
    GROUP BY characteristic, month_start HAVING count(*) >= 3 AND min(z_score) < max(z_score)
)
SELECT characteristic, a.n_months, a.premium,
       sqrt(sum(
           greatest(1 - abs(date_diff('month', a.month_start, b.month_start)) / 5, 0)
           * (a.slope - a.premium) * (b.slope - b.premium)
       )) / a.n_months AS std_error,
       a.premium / nullif(std_error, 0) AS t_stat
FROM slopes a JOIN slopes b USING (characteristic)
WHERE a.n_months >= 2
GROUP BY characteristic, a.n_months, a.premium
