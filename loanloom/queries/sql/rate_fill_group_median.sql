-- uses: cased_loans
WITH medians AS (
    SELECT grade, state, quantile_cont(int_rate, 0.5) AS group_median FROM cased_loans GROUP BY ALL)
SELECT loan_id, group_median, coalesce(l.int_rate, group_median) AS int_rate,
    l.int_rate IS NULL AND group_median IS NOT NULL AS filled
FROM cased_loans l LEFT JOIN medians USING (grade, state)
