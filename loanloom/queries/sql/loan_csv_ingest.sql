-- uses: loan_records
SELECT record_id, f[12]::BIGINT AS loan_id, f[1] AS customer_id, f[2] AS emp_title,
    f[3] AS emp_length, f[4] AS home_ownership, f[5]::DOUBLE AS annual_inc,
    f[6]::DOUBLE AS annual_inc_joint, f[7] AS verification_status, f[8] AS zip_code,
    f[9] AS addr_state, f[10]::DOUBLE AS avg_cur_bal, f[11]::DOUBLE AS tot_cur_bal,
    f[13] AS loan_status, f[14]::DOUBLE AS loan_amount, f[15] AS state,
    f[16]::DOUBLE AS funded_amount, f[17] AS term, f[18]::DOUBLE AS int_rate,
    f[19]::BIGINT AS grade, f[20] AS issue_date, f[21]::BOOLEAN AS pymnt_plan,
    f[22] AS loan_type, f[23] AS purpose, f[24] AS description
FROM loan_records WHERE reason IS NULL
