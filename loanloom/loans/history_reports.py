"""Reports on the history job's stages, each as a DataFrame function and an equivalent SQL query.

The queries use the views from ``HistoryStages.create_views``. The functions take raw loans and
impute only the columns they need. The two consecutive-loan functions also avoid a sort, because
a sum of consecutive differences equals the last value minus the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr

from loanloom.functions.binning import bin_ranges
from loanloom.loans.history import fill_columns, with_history_grade
from loanloom.operators.encoding import Codebook

# Whole-dollar bins. Any unmatched income, even one between two bins, falls into the top range.
INCOME_RANGES = {
    "0-50k": (0, 50_000),
    "50k-100k": (50_001, 100_000),
    "100k-150k": (100_001, 150_000),
}
TOP_INCOME_RANGE = ">150k"

DEFAULTS_BY_TENURE_INCOME_SQL = """
    SELECT emp_length,
           CASE WHEN annual_inc BETWEEN 0 AND 50000 THEN '0-50k'
                WHEN annual_inc BETWEEN 50001 AND 100000 THEN '50k-100k'
                WHEN annual_inc BETWEEN 100001 AND 150000 THEN '100k-150k'
                ELSE '>150k' END AS income_range,
           avg(loan_amount) AS avg_loan_amount,
           avg(int_rate) AS avg_interest_rate
    FROM loans_filled
    WHERE loan_status = 'Default'
    GROUP BY ALL
"""

FUNDING_GAP_BY_GRADE_SQL = """
    SELECT letter_grade, avg(loan_amount - funded_amount) AS avg_diff
    FROM loans_encoded
    GROUP BY ALL
    ORDER BY avg_diff DESC, letter_grade
"""

AMOUNT_BY_STATE_VERIFICATION_SQL = """
    SELECT state, verification_status, sum(loan_amount) AS total_loan_amount
    FROM loans_filled
    GROUP BY ALL
"""

LOAN_GAP_DAYS_BY_GRADE_SQL = """
    SELECT letter_grade,
           count(prev_loan_issue_date_grade) AS n_gaps,
           avg(datediff(issue_date, prev_loan_issue_date_grade)) AS avg_gap_days
    FROM loans_history
    GROUP BY letter_grade
    HAVING n_gaps > 0
"""

AMOUNT_CHANGE_BY_STATE_GRADE_SQL = """
    SELECT state_encoded, state, letter_grade,
           avg(loan_amount - prev_loan_amount_state_grade) AS avg_diff
    FROM loans_history
    GROUP BY state_encoded, state, letter_grade
    HAVING count(*) > 1
    ORDER BY state_encoded, letter_grade
"""


def defaults_by_tenure_income(loans: DataFrame) -> DataFrame:
    """Return the mean amount and rate of defaulted loans by employment length and income range."""
    filled = fill_columns(
        loans, "loan_status", "emp_length", "annual_inc", "loan_amount", "int_rate"
    )
    income_range = bin_ranges(col("annual_inc"), INCOME_RANGES, TOP_INCOME_RANGE)
    return (
        filled.filter("loan_status = 'Default'")
        .groupBy("emp_length", income_range.alias("income_range"))
        .agg(
            avg("loan_amount").alias("avg_loan_amount"),
            avg("int_rate").alias("avg_interest_rate"),
        )
    )


def funding_gap_by_grade(loans: DataFrame) -> DataFrame:
    """Return the mean of requested minus funded amount per letter grade, in descending order."""
    graded = with_history_grade(
        fill_columns(loans, "grade", "loan_amount", "funded_amount")
    )
    avg_gap = expr("avg(loan_amount - funded_amount) AS avg_diff")
    return (
        graded.groupBy("letter_grade")
        .agg(avg_gap)
        .orderBy(desc("avg_diff"), "letter_grade")
    )


def amount_by_state_verification(loans: DataFrame) -> DataFrame:
    """Return the total loan amount per state and income verification status."""
    filled = fill_columns(loans, "state", "verification_status", "loan_amount")
    total = F.sum("loan_amount").alias("total_loan_amount")
    return filled.groupBy("state", "verification_status").agg(total)


def loan_gap_days_by_grade(loans: DataFrame) -> DataFrame:
    """Return the mean days between consecutive loans per letter grade, ignoring null dates."""
    graded = with_history_grade(fill_columns(loans, "grade", "issue_date"))
    date_spans = graded.groupBy("letter_grade").agg(
        expr("count(issue_date) - 1 AS n_gaps"),
        expr("datediff(max(issue_date), min(issue_date)) AS n_days"),
    )
    return date_spans.filter("n_gaps > 0").selectExpr(
        "letter_grade", "n_gaps", "n_days / n_gaps AS avg_gap_days"
    )


def amount_change_by_state_grade(loans: DataFrame) -> DataFrame:
    """Return the mean change in amount between consecutive loans per state and letter grade."""
    filled = fill_columns(
        loans, "loan_id", "state", "grade", "issue_date", "loan_amount"
    )
    loan_struct = "struct(issue_date, loan_id, loan_amount)"
    changes = (
        with_history_grade(filled)
        .groupBy("state", "letter_grade")
        .agg(
            expr(
                f"max({loan_struct}).loan_amount - min({loan_struct}).loan_amount AS change"
            ),
            expr("count(*) - 1 AS n_steps"),
        )
        .filter("n_steps > 0")
    )
    codebook = Codebook.fit(filled, ["state"], by_frequency=True)
    return (
        codebook.encode(changes, {"state": "state_encoded"})
        .selectExpr(
            "state_encoded", "state", "letter_grade", "change / n_steps AS avg_diff"
        )
        .orderBy("state_encoded", "letter_grade")
    )
