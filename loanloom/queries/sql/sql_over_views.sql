-- uses: loans_features, loans_history
SELECT features.letter_grade, count(*) AS n_loans, avg(features.int_rate) AS avg_rate,
    avg(history.issue_date - history.prev_loan_issue_date_state_grade) AS avg_gap_days
FROM loans_features features JOIN loans_history history USING (loan_id)
WHERE features.letter_grade IS NOT NULL
GROUP BY features.letter_grade
