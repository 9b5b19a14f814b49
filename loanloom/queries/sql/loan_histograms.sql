-- uses: loan_numbers
WITH known AS (SELECT * FROM loan_numbers WHERE x IS NOT NULL),
layout AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - low AS span,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        if(span = 0, 1, ceil(greatest(log2(n) + 1, span / nullif(2 * iqr * pow(n, -1 / 3), 0))))
            ::BIGINT AS n_bins
    FROM known GROUP BY column_name),
binned AS (
    SELECT *, least(floor((x - low) * n_bins / nullif(span, 0)), n_bins - 1)::BIGINT AS bin_no,
        span / n_bins AS bin_width
    FROM known JOIN layout USING (column_name))
SELECT column_name, bin_no, n_bins, low + bin_no * bin_width AS bin_start, bin_width,
    count(*) AS n_values
FROM binned GROUP BY ALL
