SELECT * REPLACE (if(isfinite(estimated_cost), estimated_cost, NULL) AS estimated_cost)
FROM permits
