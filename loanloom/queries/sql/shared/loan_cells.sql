-- uses: finite_loans
SELECT id, column_name, x
FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM finite_loans)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
