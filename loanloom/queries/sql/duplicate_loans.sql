-- uses: cased_loans
SELECT loan_id, min(loan_id) OVER copies AS first_loan_id, count(*) OVER copies AS n_copies
FROM cased_loans
WINDOW copies AS (
    PARTITION BY customer_id, emp_title, emp_length, home_ownership, annual_inc, annual_inc_joint,
        verification_status, zip_code, addr_state, avg_cur_bal, tot_cur_bal, loan_status,
        loan_amount, state, funded_amount, term, int_rate, grade, issue_date, pymnt_plan, loan_type,
        purpose)
QUALIFY loan_id > first_loan_id
