-- uses: loans_history
SELECT letter_grade, count(*) AS n_gaps,
    avg(issue_date - prev_loan_issue_date_grade) AS avg_gap_days
FROM loans_history WHERE prev_loan_issue_date_grade IS NOT NULL GROUP BY ALL
