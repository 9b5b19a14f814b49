"""Interest rate imputation strategies that are more granular than the global median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from loanloom.functions.text import extract_first_integer
from loanloom.loans.features import parse_issue_date
from loanloom.operators.columns import nullify_non_finite
from loanloom.operators.imputation import with_group_median
from loanloom.operators.median_model import MedianModel


def fill_by_grade_and_state(loans: DataFrame) -> DataFrame:
    """Impute missing interest rates with the median for the loan's grade and state."""
    rates = nullify_non_finite(
        loans.selectExpr("loan_id", "grade", "upper(state) state", "int_rate")
    )
    return with_group_median(
        rates, ["grade", "state"], "int_rate", "group_median"
    ).selectExpr(
        "loan_id",
        "group_median",
        "coalesce(int_rate, group_median) AS int_rate",
        "int_rate IS NULL AND group_median IS NOT NULL AS filled",
    )


def fill_by_model(loans: DataFrame) -> DataFrame:
    """Impute rates that are missing or outside (0, 1) from grade, term and issue month."""
    features = loans.select(
        "loan_id",
        "grade",
        extract_first_integer("term").alias("months"),
        trunc(parse_issue_date(), "month").alias("issue_month"),
        expr("CASE WHEN int_rate > 0 AND int_rate < 1 THEN int_rate END AS known_rate"),
    )
    model = MedianModel.fit(features, "known_rate", ["grade", "months", "issue_month"])
    return model.predict(features, "predicted_rate").selectExpr(
        "loan_id",
        "known_rate",
        "known_rate IS NULL AS imputed",
        "predicted_rate",
        "coalesce(known_rate, predicted_rate) AS filled_rate",
    )
