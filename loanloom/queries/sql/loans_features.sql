-- uses: loans_clean, unified_loans
WITH priced AS (
    SELECT c.*, u.letter_grade, u.issued_on, c.int_rate / 12 AS r,
        c.loan_amount * r * pow(1 + r, u.months) / nullif(pow(1 + r, u.months) - 1, 0) AS payment
    FROM loans_clean c JOIN unified_loans u USING (loan_id))
SELECT loan_id, emp_title, emp_length, home_ownership, annual_inc, individual_joint_annual_inc,
    verification_status, avg_cur_bal, tot_cur_bal, loan_status, loan_amount, state, term, int_rate,
    grade, day(issued_on)::INT AS issue_day, month(issued_on)::INT AS issue_month,
    year(issued_on)::INT AS issue_year, pymnt_plan, loan_type, purpose, letter_grade,
    if(isfinite(payment), payment, NULL) AS monthly_installment,
    coalesce(annual_inc >= monthly_installment, false) AS salary_can_cover
FROM priced
