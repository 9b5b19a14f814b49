-- uses: encoded_features
WITH RECURSIVE payments AS (
    SELECT letter_grade, months, 1 AS payment_no, loan_amount AS balance, int_rate,
        monthly_installment
    FROM encoded_features
    WHERE letter_grade IS NOT NULL AND monthly_installment IS NOT NULL AND months IN (36, 60)
    UNION ALL
    SELECT letter_grade, months, payment_no + 1,
        balance - (monthly_installment - balance * int_rate / 12), int_rate, monthly_installment
    FROM payments WHERE payment_no < months)
SELECT letter_grade, months AS term_months, payment_no, count(*) AS n_loans,
    sum(balance) AS opening_balance, sum(balance * int_rate / 12) AS interest,
    sum(monthly_installment - balance * int_rate / 12) AS principal
FROM payments GROUP BY ALL
