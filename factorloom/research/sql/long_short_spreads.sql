-- The top quintile's return minus the bottom one's, per month.
-- uses: quintile_portfolio_returns
FROM (
    SELECT month_start, characteristic, t.equal_ret - b.equal_ret AS equal,
           t.weighted_ret - b.weighted_ret AS size
    FROM quintile_portfolio_returns t
    JOIN quintile_portfolio_returns b USING (month_start, characteristic)
    WHERE t.quintile = 5 AND b.quintile = 1
)
UNPIVOT (spread FOR weighting IN (equal, size))
