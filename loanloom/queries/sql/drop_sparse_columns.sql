-- uses: permit_cells
SELECT column_name, place, count(id) - count(x) AS n_missing,
    100 * n_missing / greatest(count(id), 1) AS missing_pct, missing_pct >= 95 AS dropped
FROM permit_cells GROUP BY column_name, place
