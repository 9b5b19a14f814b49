-- uses: cased_loans, loans_per_state, loans_per_purpose
SELECT count(*) AS n_loans, count(DISTINCT state) AS n_states,
    (SELECT state FROM loans_per_state WHERE place = 1) AS top_state,
    100 * (SELECT sum(s.n_loans) FROM loans_per_state s WHERE place <= 5) / count(state)
        AS top_five_states_pct,
    (SELECT purpose FROM loans_per_purpose WHERE place = 1) AS top_purpose,
    100 * (SELECT p.n_loans FROM loans_per_purpose p WHERE place = 1) / count(purpose)
        AS top_purpose_pct,
    count(*) FILTER (pymnt_plan) AS n_payment_plans,
    quantile_cont(loan_amount, 0.5) AS median_loan_amount
FROM cased_loans
