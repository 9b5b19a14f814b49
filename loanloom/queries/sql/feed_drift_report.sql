-- uses: latest_deliveries
WITH sides AS (
    SELECT true AS is_base, * FROM loans
    UNION ALL BY NAME
    SELECT false AS is_base, * FROM latest_deliveries ANTI JOIN loans USING (loan_id)),
numbers AS (
    UNPIVOT (SELECT is_base, annual_inc, annual_inc_joint, avg_cur_bal, tot_cur_bal, loan_amount,
                 int_rate, grade::DOUBLE AS grade FROM sides)
    ON COLUMNS(* EXCLUDE (is_base)) INTO NAME column_name VALUE number),
categories AS (
    UNPIVOT (SELECT is_base, emp_length, verification_status, term, upper(state) AS state,
                 if(home_ownership = 'ANY', 'OTHER', home_ownership) AS home_ownership,
                 regexp_replace(loan_status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
                     AS loan_status,
                 if(lower(loan_type) = 'joint app', 'joint', lower(loan_type)) AS loan_type,
                 lower(purpose) AS purpose
             FROM sides)
    ON COLUMNS(* EXCLUDE (is_base)) INTO NAME column_name VALUE category),
counts AS (
    SELECT column_name, number, category, count(*) FILTER (is_base) AS b,
        count(*) FILTER (NOT is_base) AS n
    FROM (FROM numbers WHERE isfinite(number) UNION ALL BY NAME FROM categories) GROUP BY ALL),
gaps AS (
    SELECT *, abs(b / sum(b) OVER whole - n / sum(n) OVER whole) AS gap,
        abs(sum(b) OVER below / sum(b) OVER whole - sum(n) OVER below / sum(n) OVER whole) AS lead,
        coalesce(number NOT BETWEEN min(number) FILTER (b > 0) OVER whole
                                AND max(number) FILTER (b > 0) OVER whole, b = 0) AS is_unseen
    FROM counts
    WINDOW whole AS (PARTITION BY column_name),
        below AS (PARTITION BY column_name ORDER BY number)),
names AS (
    SELECT unnest(['annual_inc', 'annual_inc_joint', 'avg_cur_bal', 'tot_cur_bal', 'loan_amount',
        'int_rate', 'grade', 'emp_length', 'home_ownership', 'verification_status', 'loan_status',
        'state', 'term', 'loan_type', 'purpose']) AS column_name)
SELECT column_name, coalesce(sum(b), 0)::BIGINT AS n_base, coalesce(sum(n), 0)::BIGINT AS n_new,
    CASE WHEN n_base > 0 AND n_new > 0 THEN if(count(number) > 0, max(lead), sum(gap) / 2)
    END AS distance,
    CASE WHEN n_base > 0 AND n_new > 0 THEN sum(if(is_unseen, n, 0))::BIGINT END AS n_unseen
FROM names LEFT JOIN gaps USING (column_name) GROUP BY column_name
