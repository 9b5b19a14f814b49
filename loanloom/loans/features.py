"""Feature engineering and amortization schedules for cleaned loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, when

from loanloom.functions.dates import DAY_FIRST, date_parts, parse_date
from loanloom.functions.lending import (
    is_affordable,
    letter_grade,
    monthly_installment,
    remaining_balance,
)
from loanloom.functions.text import extract_first_integer
from loanloom.loans.cleaning import CleaningRules
from loanloom.operators.columns import insert_after
from loanloom.plans.concurrency import repartition_for_parallelism

LOAN_TERMS_MONTHS = (36, 60)


def parse_issue_date() -> Column:
    """Parse the raw ``issue_date`` string as a date, returning null if it is invalid."""
    return parse_date(col("issue_date"), DAY_FIRST)


def with_letter_grade(loans: DataFrame) -> DataFrame:
    """Add a ``letter_grade`` column (A to G)."""
    return loans.withColumn("letter_grade", letter_grade(col("grade")))


def add_features(cleaned: DataFrame) -> DataFrame:
    """Split the issue date into parts; add letter grade, installment and an affordability flag.

    The flag compares the full annual income with a single monthly installment.
    """
    parsed = cleaned.withColumn("issue_date", parse_issue_date())
    with_date_parts = insert_after(
        parsed, "issue_date", date_parts("issue_date", "issue")
    ).drop("issue_date")
    installment = monthly_installment(
        col("loan_amount"), col("int_rate"), col("_months")
    )
    salary_can_cover = is_affordable(col("annual_inc"), col("monthly_installment"))
    return (
        with_letter_grade(with_date_parts)
        .withColumn("_months", extract_first_integer("term"))
        .withColumn("monthly_installment", installment)
        .withColumn("salary_can_cover", salary_can_cover)
        .drop("_months")
    )


def fit_features(loans: DataFrame) -> tuple[CleaningRules, DataFrame]:
    """Fit the cleaning rules on raw loans and return them with the resulting feature table."""
    rules = CleaningRules.fit(loans)
    estimated_rows = max(
        (summary.n_values for summary in rules.summaries.values()), default=0
    )
    return rules, add_features(
        rules.apply(repartition_for_parallelism(loans, estimated_rows))
    )


def build_amortization_schedule(
    features: DataFrame, terms: Sequence[int] = LOAN_TERMS_MONTHS
) -> DataFrame:
    """Sum each payment's opening balance, interest and principal by letter grade and term.

    The schedule is linear in amount and installment, so loans with the same rate are pre-aggregated
    and only those totals are exploded into monthly rows.
    """
    grouped = features.groupBy(
        "letter_grade", extract_first_integer("term").alias("term_months"), "int_rate"
    )
    # Filtering inside the aggregates keeps Spark from pushing the whole formula down into the scan.
    totals = grouped.agg(
        expr("count(monthly_installment) AS n_loans"),
        expr(
            "sum(loan_amount) FILTER (WHERE monthly_installment IS NOT NULL) AS amount"
        ),
        expr("sum(monthly_installment) AS installment"),
    )
    is_eligible = col("term_months").isin(*terms) & expr(
        "letter_grade IS NOT NULL AND n_loans > 0"
    )
    payment_numbers = when(is_eligible, expr("sequence(1, term_months)"))
    balance = remaining_balance(
        col("amount"), col("installment"), col("int_rate"), col("payment_no") - 1
    )
    return (
        totals.withColumn("payment_no", explode(payment_numbers))
        .withColumn("balance", balance)
        .groupBy("letter_grade", "term_months", "payment_no")
        .agg(
            expr("sum(n_loans) AS n_loans"),
            expr("sum(balance) AS opening_balance"),
            expr("sum(balance * int_rate / 12) AS interest"),
            expr("sum(installment - balance * int_rate / 12) AS principal"),
        )
    )
