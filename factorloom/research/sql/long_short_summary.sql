-- The statistics of each long-short strategy.
-- uses: long_short_spreads
SELECT characteristic, weighting, count(*) AS n_months, avg(spread) AS mean_spread,
       stddev_samp(spread) AS sd_spread, min(spread) AS worst_spread,
       mean_spread * sqrt(n_months) / nullif(sd_spread, 0) AS t_stat
FROM long_short_spreads GROUP BY characteristic, weighting
