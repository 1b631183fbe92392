-- Clipped values, z-scores and rank scores within each month.
-- uses: month_end_values
WITH bounds AS (
    SELECT month_start, characteristic, list_sort(list(raw_value)) AS v, len(v) AS n,
           1 + 0.01::DOUBLE * (n - 1) AS a, 1 + 0.99::DOUBLE * (n - 1) AS b,
           v[floor(a)::INT] + (a - floor(a)) * (v[ceil(a)::INT] - v[floor(a)::INT]) AS low,
           v[floor(b)::INT] + (b - floor(b)) * (v[ceil(b)::INT] - v[floor(b)::INT]) AS high
    FROM month_end_values GROUP BY month_start, characteristic
), scored AS (
    SELECT stock_id, month_start, characteristic, raw_value,
           least(greatest(raw_value, low), high) AS clipped,
           if(low < high, (clipped - avg(clipped) OVER w) / stddev_samp(clipped) OVER w, NULL) AS z,
           (rank() OVER ascending + count(*) OVER ascending) / 2 / (n + 1) - 0.5 AS rank_score
    FROM month_end_values JOIN bounds USING (month_start, characteristic)
    WINDOW w AS (PARTITION BY month_start, characteristic), ascending AS (w ORDER BY raw_value)
)
SELECT * EXCLUDE (z, rank_score), if(abs(z) <= 1e-12, 0, z) AS z_score, rank_score FROM scored
