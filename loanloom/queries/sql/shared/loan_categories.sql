SELECT column_name, x
FROM (SELECT * REPLACE (pymnt_plan::VARCHAR AS pymnt_plan) FROM loans)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    customer_id, emp_title, emp_length, home_ownership, verification_status, zip_code, addr_state,
    loan_status, state, term, issue_date, pymnt_plan, loan_type, purpose, description))
