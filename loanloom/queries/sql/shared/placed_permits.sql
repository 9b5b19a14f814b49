-- uses: finite_permits
WITH placed AS (SELECT * FROM finite_permits WHERE zipcode IS NOT NULL),
medians AS (
    SELECT permit_type_definition, quantile_cont(estimated_cost, 0.5) AS type_median
    FROM placed GROUP BY ALL)
SELECT placed.*, coalesce(estimated_cost, type_median) AS filled_cost
FROM placed LEFT JOIN medians USING (permit_type_definition)
