"""Reports on the model-ready table, where amounts and incomes are z-scores.

State reports aggregate by state code first and decode only the result rows to state names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, desc, expr

from loanloom.functions.sql_text import literal, quoted
from loanloom.loans.model_ready import LABEL_ENCODED_COLUMNS, UNPAID_STATUSES
from loanloom.operators.columns import column_stats, union_with_label
from loanloom.operators.encoding import any_flag_set, flag_columns
from loanloom.operators.lookup import decode
from loanloom.operators.ordering import first_per_group, top_k
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import save_all

_HAS_STATE = "state IS NOT NULL"

# Joins the views of both loan jobs to report cleaned rates alongside the days between loans.
RATE_AND_PACE_BY_GRADE_SQL = """
    WITH by_code AS (
        SELECT string(ready.letter_grade) AS encoded, count(*) AS n_loans,
            avg(ready.int_rate) AS avg_rate,
            avg(datediff(issue_date, prev_loan_issue_date_state_grade)) AS avg_gap_days
        FROM model_ready ready JOIN loans_history USING (loan_id)
        GROUP BY ready.letter_grade)
    SELECT original AS letter_grade, n_loans, avg_rate, avg_gap_days
    FROM by_code JOIN model_ready_lookup USING (encoded)
    WHERE column_name = 'letter_grade'
"""


def build_data_dictionary(df: DataFrame) -> DataFrame:
    """Profile each non-key column, including the source column and category of one-hot columns."""
    one_hot_columns = flag_columns(df)

    def build_stat_exprs(name: str) -> dict[str, str]:
        source, category = one_hot_columns.get(name, (name, None))
        value_sql = f"double({quoted(name)})"
        return {
            "source_column": literal(source),
            "flag_value": f"string({literal(category)})",
            "n_values": f"count({value_sql})",
            "mean_value": f"avg({value_sql})",
            "min_value": f"min({value_sql})",
            "max_value": f"max({value_sql})",
        }

    return column_stats(
        df, [name for name in df.columns if name != "loan_id"], build_stat_exprs
    )


def largest_loans(df: DataFrame, n_loans: int = 20) -> DataFrame:
    """Return the top ``n_loans`` loans by amount, breaking ties by lowest loan ID."""
    with_amount = df.filter("loan_amount IS NOT NULL")
    return top_k(with_amount, [desc("loan_amount"), "loan_id"], n_loans)


def avg_amount_in_years(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the count and mean amount of loans issued in the inclusive year range."""
    in_range = df.filter(col("issue_year").between(first_year, last_year))
    return in_range.selectExpr(
        "count(loan_amount) AS n_loans", "avg(loan_amount) AS avg_loan_amount"
    )


def avg_income_by_state(tables: EncodedTable) -> DataFrame:
    """Return the mean income per state, in descending order."""
    by_state = tables.rows.filter(_HAS_STATE).groupBy("state")
    means = by_state.agg(avg("annual_inc").alias("avg_income"))
    return _decode_states(means, tables).orderBy(desc("avg_income"), "state_code")


def get_state_with_extreme_rate(tables: EncodedTable, highest: bool) -> DataFrame:
    """Return the state of the single loan with the highest or lowest interest rate."""
    rates = tables.rows.select("state", "int_rate").dropna()
    rate_order = desc("int_rate") if highest else asc("int_rate")
    return _decode_states(rates.orderBy(rate_order, "state").limit(1), tables)


def top_grade_by_state(tables: EncodedTable) -> DataFrame:
    """Return the code of the most frequent letter grade in each state."""
    graded = tables.rows.selectExpr("state", "letter_grade AS grade_code").dropna()
    counts = graded.groupBy("state", "grade_code").agg(expr("count(*) AS n_loans"))
    top_grades = first_per_group(counts, ["state"], [desc("n_loans"), "grade_code"])
    return _decode_states(top_grades, tables).drop("state_code").orderBy("state")


def most_unpaid_state(tables: EncodedTable) -> DataFrame:
    """Return the state with the most loans that are charged off, in default or late."""
    unpaid = tables.rows.filter(
        any_flag_set(tables.rows, "loan_status", *UNPAID_STATUSES) == 1
    )
    counts = (
        unpaid.filter(_HAS_STATE).groupBy("state").agg(expr("count(*) AS n_unpaid"))
    )
    return _decode_states(counts.orderBy(desc("n_unpaid"), "state").limit(1), tables)


def decode_loans(tables: EncodedTable) -> DataFrame:
    """Return each loan's label codes and decoded values, excluding loans with a missing code."""
    loans = tables.rows.select("loan_id", *LABEL_ENCODED_COLUMNS)
    for column in LABEL_ENCODED_COLUMNS:
        loans = decode(loans, tables.lookup, column)
    return loans.select(
        "loan_id",
        *(c for name in LABEL_ENCODED_COLUMNS for c in (f"{name}_code", name)),
    )


def create_views(tables: EncodedTable) -> None:
    """Register the ``model_ready`` and ``model_ready_lookup`` temp views."""
    tables.rows.createOrReplaceTempView("model_ready")
    tables.lookup.createOrReplaceTempView("model_ready_lookup")


def build_standard_reports(
    tables: EncodedTable, folder: str, year_range: tuple[int, int] = (2015, 2018)
) -> DataFrame:
    """Save the seven reports and the decoded loans by name, and register the temp views.

    Requires neither fitting nor the raw loans. Returns each report's main metric (``figure``) by
    ``question`` and ``subject``.
    """
    create_views(tables)
    report_builders = {
        "largest_loans": lambda: largest_loans(tables.rows),
        "avg_income_by_state": lambda: avg_income_by_state(tables),
        "highest_rate_state": lambda: get_state_with_extreme_rate(tables, highest=True),
        "lowest_rate_state": lambda: get_state_with_extreme_rate(tables, highest=False),
        "top_grade_by_state": lambda: top_grade_by_state(tables),
        "most_unpaid_state": lambda: most_unpaid_state(tables),
        "avg_amount_in_years": lambda: avg_amount_in_years(tables.rows, *year_range),
        "decoded_loans": lambda: decode_loans(tables),
    }
    return _summarize_answers(
        save_all(tables.rows.sparkSession, report_builders, folder), tables.lookup
    )


def _summarize_answers(
    reports: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    grades = reports["top_grade_by_state"].withColumnRenamed(
        "grade_code", "letter_grade"
    )
    reports = {**reports, "top_grade_by_state": decode(grades, lookup, "letter_grade")}
    summary_exprs = {
        "largest_loans": ("loan_id", "NULL", "loan_amount"),
        "avg_income_by_state": ("state", "NULL", "avg_income"),
        "highest_rate_state": ("state", "NULL", "int_rate"),
        "lowest_rate_state": ("state", "NULL", "int_rate"),
        "top_grade_by_state": ("state", "letter_grade", "n_loans"),
        "most_unpaid_state": ("state", "NULL", "n_unpaid"),
        "avg_amount_in_years": ("'all'", "NULL", "avg_loan_amount"),
    }
    summaries = {
        report_name: reports[report_name].selectExpr(
            f"string({subject}) AS subject",
            f"string({grade}) AS letter_grade",
            f"double({metric}) AS figure",
        )
        for report_name, (subject, grade, metric) in summary_exprs.items()
    }
    return union_with_label(summaries, "question")


def _decode_states(df: DataFrame, tables: EncodedTable) -> DataFrame:
    metric_columns = [name for name in df.columns if name != "state"]
    return decode(df, tables.lookup, "state").select(
        "state_code", "state", *metric_columns
    )
