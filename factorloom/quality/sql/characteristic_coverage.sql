-- The yearly distribution of every characteristic.
-- uses: panel_values
SELECT year, characteristic, count(*) - count(value) AS n_null,
       count(value) - count(usable) AS n_infinite, count(usable) AS n_finite,
       avg(usable) AS mean_value,
       if(min(usable) = max(usable), 0 * stddev_samp(usable), stddev_samp(usable)) AS sd_value,
       min(usable) AS min_value, median(usable) AS median_value, max(usable) AS max_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS usable FROM panel_values)
GROUP BY year, characteristic
