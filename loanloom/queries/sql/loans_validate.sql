-- uses: unified_loans
SELECT loan_id, rule_name
FROM (
    SELECT loan_id, unnest([
        if(grade NOT BETWEEN 1 AND 35, 'grade_range', NULL),
        if(NOT regexp_full_match(state, '[A-Z]{2}'), 'state_code', NULL),
        if(state <> addr_state, 'state_match', NULL),
        if(term IS NOT NULL AND coalesce(months, 0) NOT IN (36, 60), 'term_months', NULL),
        if(issue_date IS NOT NULL AND issued_on IS NULL, 'issue_date', NULL),
        if(int_rate <= 0 OR int_rate >= 1, 'rate_fraction', NULL),
        if(loan_type = 'joint' AND annual_inc_joint IS NULL, 'joint_income', NULL)]) AS rule_name
    FROM unified_loans)
WHERE rule_name IS NOT NULL
