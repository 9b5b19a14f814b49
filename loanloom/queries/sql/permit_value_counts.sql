-- uses: placed_permits
SELECT column_name, category, count(*) AS n_permits,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM placed_permits UNPIVOT (category FOR column_name IN (permit_type_definition, neighborhood))
GROUP BY column_name, category
