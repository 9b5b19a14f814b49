-- uses: placed_permits
SELECT permit_type_definition, count(estimated_cost) AS n_costs, count(*) - n_costs AS n_missing,
    avg(estimated_cost) AS mean_cost, quantile_cont(estimated_cost, 0.5) AS median_cost,
    round(mean_cost - median_cost, 6) AS mean_minus_median
FROM placed_permits WHERE permit_type_definition IS NOT NULL GROUP BY permit_type_definition
