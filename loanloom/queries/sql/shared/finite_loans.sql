SELECT * REPLACE (
    if(isfinite(annual_inc), annual_inc, NULL) AS annual_inc,
    if(isfinite(annual_inc_joint), annual_inc_joint, NULL) AS annual_inc_joint,
    if(isfinite(avg_cur_bal), avg_cur_bal, NULL) AS avg_cur_bal,
    if(isfinite(tot_cur_bal), tot_cur_bal, NULL) AS tot_cur_bal,
    if(isfinite(loan_amount), loan_amount, NULL) AS loan_amount,
    if(isfinite(funded_amount), funded_amount, NULL) AS funded_amount,
    if(isfinite(int_rate), int_rate, NULL) AS int_rate)
FROM loans
