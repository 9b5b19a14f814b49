-- uses: loans_filled, loans_encoded
SELECT loan_id, customer_id, emp_title, annual_inc, annual_inc_joint, zip_code, addr_state,
    avg_cur_bal, tot_cur_bal, loan_status, loan_amount, funded_amount, term, int_rate, issue_date,
    pymnt_plan, description, emp_length_encoded, state_encoded, purpose_encoded, letter_grade,
    hot_flags,
    lag(issue_date) OVER by_grade AS prev_loan_issue_date_grade,
    lag(loan_amount) OVER by_grade AS prev_loan_amount_grade,
    lag(issue_date) OVER by_both AS prev_loan_issue_date_state_grade,
    lag(loan_amount) OVER by_both AS prev_loan_amount_state_grade
FROM loans_filled JOIN loans_encoded USING (loan_id)
WINDOW by_grade AS (PARTITION BY letter_grade ORDER BY issue_date NULLS FIRST, loan_id),
    by_both AS (PARTITION BY state_encoded, letter_grade ORDER BY issue_date NULLS FIRST, loan_id)
