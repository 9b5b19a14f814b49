-- uses: finite_loans
SELECT * REPLACE (
    regexp_replace(loan_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS loan_status,
    upper(state) AS state,
    upper(addr_state) AS addr_state,
    lower(purpose) AS purpose,
    lower(loan_type) AS loan_type)
FROM finite_loans
