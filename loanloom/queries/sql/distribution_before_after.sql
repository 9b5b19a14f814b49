-- uses: repaired_numbers
WITH cells AS (
    SELECT column_name, 'before' AS stage, x FROM repaired_numbers WHERE x IS NOT NULL
    UNION ALL SELECT column_name, 'after', repaired FROM repaired_numbers WHERE x IS NOT NULL),
layout AS (
    SELECT column_name, stage, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
        min(x) AS low, max(x) - low AS span,
        if(span = 0, 1, ceil(greatest(
            log2(n_values) + 1, span / nullif(2 * (q3 - q1) * pow(n_values, -1 / 3), 0))))::BIGINT
            AS n_bins
    FROM cells GROUP BY column_name, stage),
placed AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside,
        count(*) OVER (PARTITION BY column_name, stage,
            least(floor((x - low) * n_bins / nullif(span, 0)), n_bins - 1)) AS bin_count
    FROM cells JOIN layout USING (column_name, stage))
SELECT column_name, stage, n_values, q1, median_value, q3,
    least(min(x) FILTER (inside), q1) AS whisker_low,
    greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_beyond, n_bins, max(bin_count) AS fullest_bin_count
FROM placed GROUP BY column_name, stage, n_values, q1, median_value, q3, n_bins
