-- Moves between quintiles from one month to the next.
-- uses: quintile_members
SELECT a.characteristic, a.quintile AS from_quintile, coalesce(b.quintile, 0) AS to_quintile,
       count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.characteristic, a.quintile) AS share
FROM quintile_members a
LEFT JOIN quintile_members b
    ON b.stock_id = a.stock_id AND b.characteristic = a.characteristic
   AND b.month_start = a.month_start + INTERVAL 1 MONTH
WHERE a.month_start < DATE '2024-12-01'
GROUP BY a.characteristic, a.quintile, b.quintile
