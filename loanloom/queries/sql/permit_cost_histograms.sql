-- uses: placed_permits
WITH costs AS (
    SELECT series, x
    FROM (
        SELECT estimated_cost AS kept, filled_cost AS filled,
            if(permit_type_definition = 'demolitions', estimated_cost, NULL) AS demolitions
        FROM placed_permits)
    UNPIVOT (x FOR series IN (kept, demolitions, filled))),
layout AS (
    SELECT series, count(*) AS n, min(x) AS low, max(x) - low AS span,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        least(50, if(iqr = 0, floor(sqrt(n)), ceil(span / (2 * iqr * pow(n, -1 / 3)))))::INT AS k
    FROM costs GROUP BY series HAVING span > 0),
counts AS (
    SELECT series, least(floor((x - low) * k / span), k - 1)::INT AS bin_no, count(*) AS hits
    FROM costs JOIN layout USING (series) GROUP BY ALL),
bins AS (SELECT *, unnest(range(k))::INT AS bin_no FROM layout)
SELECT series, bin_no, low + bin_no * (span / k) AS bin_start, coalesce(hits, 0) AS n_values,
    n_values / (n * span / k) AS density
FROM bins LEFT JOIN counts USING (series, bin_no)
