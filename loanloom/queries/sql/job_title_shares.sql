SELECT coalesce(emp_title, 'Not Specified') AS emp_title, count(*) AS n_loans,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM loans GROUP BY 1
