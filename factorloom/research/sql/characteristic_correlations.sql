-- Monthly correlations of the clipped characteristics, averaged.
-- uses: standardized_characteristics
SELECT characteristic_a, characteristic_b, count(*) AS n_months, avg(r) AS mean_correlation
FROM (
    SELECT a.characteristic AS characteristic_a, b.characteristic AS characteristic_b,
           corr(a.clipped, b.clipped) AS r
    FROM standardized_characteristics a
    JOIN standardized_characteristics b USING (stock_id, month_start)
    WHERE a.characteristic < b.characteristic
    GROUP BY a.characteristic, b.characteristic, month_start
    HAVING count(*) >= 3 AND min(a.clipped) < max(a.clipped) AND min(b.clipped) < max(b.clipped)
)
GROUP BY characteristic_a, characteristic_b
