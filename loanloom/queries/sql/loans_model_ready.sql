-- uses: encoded_features
WITH cells AS (
    SELECT loan_id, column_name, x FROM encoded_features
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        annual_inc, avg_cur_bal, tot_cur_bal, loan_amount, monthly_installment))),
scored AS (
    SELECT loan_id, column_name,
        if(min(x) OVER w = max(x) OVER w, x - x, (x - avg(x) OVER w) / stddev_pop(x) OVER w)
            AS score
    FROM cells WINDOW w AS (PARTITION BY column_name)),
scores AS (SELECT loan_id, map(list(column_name), list(score)) AS z FROM scored GROUP BY ALL)
SELECT loan_id, emp_length_code AS emp_length, z['annual_inc'] AS annual_inc,
    individual_joint_annual_inc, z['avg_cur_bal'] AS avg_cur_bal, z['tot_cur_bal'] AS tot_cur_bal,
    z['loan_amount'] AS loan_amount, state_code AS state, months AS term, int_rate, issue_day,
    issue_month, issue_year, pymnt_plan::INT AS pymnt_plan, grade_code AS letter_grade,
    z['monthly_installment'] AS monthly_installment, salary_can_cover::INT AS salary_can_cover,
    concat_ws('|', 'home_ownership=' || home_ownership,
        'verification_status=' || verification_status, 'loan_status=' || loan_status,
        'loan_type=' || loan_type, 'purpose=' || merged_purpose) AS hot_flags
FROM encoded_features JOIN scores USING (loan_id)
