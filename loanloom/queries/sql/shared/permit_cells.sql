-- uses: finite_permits
WITH cells AS (
    SELECT id, column_name, x
    FROM (SELECT permit_id AS id, COLUMNS(*)::VARCHAR FROM finite_permits)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))),
places AS (SELECT column_name, (row_number() OVER ())::INT AS place FROM (DESCRIBE permits))
SELECT * FROM places LEFT JOIN cells USING (column_name)
