-- uses: latest_deliveries, loan_modes, loans_history
WITH everything AS (
    SELECT loan_id, state, grade, issue_date, loan_amount FROM loans
    UNION ALL SELECT loan_id, state, grade, issue_date, loan_amount
    FROM latest_deliveries WHERE loan_id NOT IN (SELECT loan_id FROM loans)),
filled AS (
    SELECT loan_id, coalesce(state, usual['state']) AS state,
        CASE WHEN grade IS NULL THEN 'A'
             WHEN grade BETWEEN 0 AND 35 THEN chr((65 + least(grade // 5, 6))::INT)
             ELSE 'Unknown' END AS letter_grade,
        try_strptime(
            regexp_extract(
                coalesce(issue_date, usual['issue_date']), '^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$'),
            '%d %B %Y')::DATE AS issue_date,
        if(isfinite(loan_amount), loan_amount, 0) AS loan_amount
    FROM everything, loan_modes),
linked AS (
    SELECT *,
        lag(issue_date) OVER by_grade AS prev_loan_issue_date_grade,
        lag(loan_amount) OVER by_grade AS prev_loan_amount_grade,
        lag(issue_date) OVER by_both AS prev_loan_issue_date_state_grade,
        lag(loan_amount) OVER by_both AS prev_loan_amount_state_grade
    FROM filled
    WINDOW by_grade AS (PARTITION BY letter_grade ORDER BY issue_date NULLS FIRST, loan_id),
        by_both AS (PARTITION BY state, letter_grade ORDER BY issue_date NULLS FIRST, loan_id))
SELECT n.loan_id, if(o.loan_id IS NULL, 'inserted', 'updated') AS outcome, n.* EXCLUDE (loan_id)
FROM linked n LEFT JOIN loans_history o ON n.loan_id = o.loan_id
WHERE o.loan_id IS NULL
    OR n.prev_loan_issue_date_grade IS DISTINCT FROM o.prev_loan_issue_date_grade
    OR n.prev_loan_amount_grade IS DISTINCT FROM o.prev_loan_amount_grade
    OR n.prev_loan_issue_date_state_grade IS DISTINCT FROM o.prev_loan_issue_date_state_grade
    OR n.prev_loan_amount_state_grade IS DISTINCT FROM o.prev_loan_amount_state_grade
