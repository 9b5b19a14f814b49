-- uses: unified_loans, repaired_numbers
WITH numbers AS (
    SELECT loan_id, map(list(column_name), list(repaired)) AS r FROM repaired_numbers GROUP BY ALL)
SELECT loan_id, coalesce(emp_title, 'Not Specified') AS emp_title,
    coalesce(emp_length, 'Not Specified') AS emp_length, home_ownership,
    r['annual_inc'] AS annual_inc, r['individual_joint_annual_inc'] AS individual_joint_annual_inc,
    verification_status, r['avg_cur_bal'] AS avg_cur_bal, r['tot_cur_bal'] AS tot_cur_bal,
    loan_status, r['loan_amount'] AS loan_amount, state, term, r['int_rate'] AS int_rate, grade,
    issue_date, pymnt_plan, loan_type, purpose
FROM unified_loans JOIN numbers USING (loan_id)
