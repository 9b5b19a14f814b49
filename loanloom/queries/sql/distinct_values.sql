-- uses: loan_categories
SELECT DISTINCT column_name, x AS category FROM loan_categories
WHERE column_name IN ('home_ownership', 'loan_status', 'term', 'loan_type', 'purpose')
