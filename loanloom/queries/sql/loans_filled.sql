-- uses: finite_loans, loan_modes
SELECT finite_loans.* REPLACE (
    coalesce(customer_id, usual['customer_id']) AS customer_id,
    lower(coalesce(emp_title, usual['emp_title'])) AS emp_title,
    coalesce(emp_length, usual['emp_length']) AS emp_length,
    coalesce(home_ownership, usual['home_ownership']) AS home_ownership,
    coalesce(annual_inc, 0) AS annual_inc,
    coalesce(annual_inc_joint, 0) AS annual_inc_joint,
    coalesce(verification_status, usual['verification_status']) AS verification_status,
    lower(coalesce(zip_code, usual['zip_code'])) AS zip_code,
    coalesce(addr_state, usual['addr_state']) AS addr_state,
    coalesce(avg_cur_bal, 0) AS avg_cur_bal,
    coalesce(tot_cur_bal, 0) AS tot_cur_bal,
    coalesce(loan_status, usual['loan_status']) AS loan_status,
    coalesce(loan_amount, 0) AS loan_amount,
    coalesce(state, usual['state']) AS state,
    coalesce(funded_amount, 0) AS funded_amount,
    coalesce(term, usual['term']) AS term,
    coalesce(int_rate, 0) AS int_rate,
    coalesce(grade, 0) AS grade,
    try_strptime(
        regexp_extract(
            coalesce(issue_date, usual['issue_date']), '^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$'),
        '%d %B %Y')::DATE AS issue_date,
    coalesce(pymnt_plan, usual['pymnt_plan']::BOOLEAN) AS pymnt_plan,
    lower(regexp_replace(coalesce(loan_type, usual['loan_type']), '^Joint App$', 'JOINT'))
        AS loan_type,
    coalesce(purpose, usual['purpose']) AS purpose,
    lower(coalesce(description, usual['description'])) AS description)
FROM finite_loans, loan_modes
