-- uses: loan_records
SELECT record_id, file_name, line_no, reason, if(reason = 'bad_value', misfit, NULL) AS bad_column,
    record_text
FROM loan_records WHERE reason IS NOT NULL
