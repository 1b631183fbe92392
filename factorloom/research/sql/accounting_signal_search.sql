-- Ratios of every amount, tested as predictors of next month's returns.
-- uses: investable_universe, report_validity_intervals, merged_statements, monthly_returns
WITH newest AS (
    SELECT *, total_assets AS assets FROM merged_statements
    QUALIFY variant = max(variant) OVER (PARTITION BY stock_id, period_end)
), amounts AS (
    UNPIVOT newest ON COLUMNS(* EXCLUDE (stock_id, period_end, variant, assets))
    INTO NAME measure VALUE amount
), signals AS (
    SELECT u.month_start, a.measure, form, scale, r.ret,
           if(scale = 'assets', a.assets, u.size) AS divisor,
           if(form = 'level', a.amount, a.amount - old.amount) / divisor AS signal
    FROM investable_universe u
    JOIN report_validity_intervals v ON v.stock_id = u.stock_id
        AND valid_from <= last_day(u.month_start)
        AND last_day(u.month_start) < coalesce(valid_to, DATE '9999-01-01')
    JOIN amounts a ON a.stock_id = v.stock_id AND a.period_end = v.period_end
    LEFT JOIN amounts old ON old.stock_id = a.stock_id AND old.measure = a.measure
        AND old.period_end = a.period_end - INTERVAL 1 YEAR
    JOIN monthly_returns r
        ON r.stock_id = u.stock_id AND r.month_start = u.month_start + INTERVAL 1 MONTH
    CROSS JOIN (VALUES ('level'), ('change')) forms(form)
    CROSS JOIN (VALUES ('assets'), ('size')) scales(scale)
    WHERE investable
), ranked AS (
    SELECT month_start, measure, form, scale,
           (rank() OVER by_signal + count(*) OVER by_signal) / 2 AS x,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM signals WHERE divisor > 0 AND signal IS NOT NULL
    WINDOW by_signal AS (PARTITION BY month_start, measure, form, scale ORDER BY signal),
           by_return AS (PARTITION BY month_start, measure, form, scale ORDER BY ret)
), scores AS (
    SELECT measure, form, scale, corr(x, y) AS score FROM ranked
    GROUP BY month_start, measure, form, scale
    HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
), tests AS (
    SELECT measure, form, scale, count(*) AS n_months,
           if(abs(avg(score)) <= 1e-12, 0, avg(score)) AS mean_score,
           mean_score * sqrt(n_months) / stddev_samp(score) AS t_stat
    FROM scores GROUP BY measure, form, scale HAVING n_months >= 12 AND stddev_samp(score) > 1e-9
), tails AS (
    -- The error function as its series in powers of z, which is half the squared statistic.
    SELECT * EXCLUDE (z), if(z = 0, 1, if(z > 50, 0, 1 - list_sum(
        [exp((n + 0.5) * ln(greatest(z, 1e-300)) - z - lgamma(n + 1.5)) FOR n IN range(300)]
    ))) AS p_value
    FROM (SELECT *, t_stat * t_stat / 2 AS z FROM tests)
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS scaled FROM tails)
