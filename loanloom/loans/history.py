"""Build the loan history table: impute nulls by data type, encode, and add previous-loan lags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from loanloom.functions.lending import employment_years, history_letter_grade
from loanloom.functions.sql_text import Scalar
from loanloom.functions.text import replace_values
from loanloom.loans.features import parse_issue_date
from loanloom.operators.columns import ReportedTable, insert_after, select_columns
from loanloom.operators.encoding import Codebook, one_hot_encode
from loanloom.operators.imputation import fill_constants, default_fill_values
from loanloom.operators.missing import missing_profile, require_no_nulls
from loanloom.operators.ordering import LagSpec, with_lag_columns
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.sizing import local_frame
from loanloom.sources.encoded_table import EncodedTable

LOWER_CASED_COLUMNS = ("zip_code", "emp_title", "loan_type", "description")
ONE_HOT_COLUMNS = ("verification_status", "home_ownership", "loan_type")
FREQUENCY_ENCODED_COLUMNS = {"state": "state_encoded", "purpose": "purpose_encoded"}

# Maps each source column dropped from the saved table to its encoded replacement.
ENCODED_COLUMN_NAMES = {
    "emp_length": "emp_length_encoded",
    "grade": "letter_grade",
    **FREQUENCY_ENCODED_COLUMNS,
}

LOAN_SORT_COLUMNS = ("issue_date", "loan_id")
LAG_SPECS = (
    LagSpec(
        keys=("letter_grade",),
        values={
            "prev_loan_issue_date_grade": "issue_date",
            "prev_loan_amount_grade": "loan_amount",
        },
    ),
    LagSpec(
        keys=("state", "letter_grade"),
        values={
            "prev_loan_issue_date_state_grade": "issue_date",
            "prev_loan_amount_state_grade": "loan_amount",
        },
    ),
)
LAG_COLUMNS = tuple(name for spec in LAG_SPECS for name in spec.values)


def normalize_joint_loan_type(loans: DataFrame) -> DataFrame:
    """Normalize the loan type ``Joint App`` to ``JOINT``."""
    return loans.withColumn(
        "loan_type", replace_values(col("loan_type"), {"Joint App": "JOINT"})
    )


def apply_fills(loans: DataFrame, fill_values: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls, normalize strings and parse the issue date, skipping absent columns."""
    filled = fill_constants(loans, fill_values)
    if "loan_type" in loans.columns:
        filled = normalize_joint_loan_type(filled)
    if "issue_date" in loans.columns:
        filled = filled.withColumn("issue_date", parse_issue_date())
    return filled.withColumns(
        {name: lower(name) for name in LOWER_CASED_COLUMNS if name in loans.columns}
    )


def fill_columns(loans: DataFrame, *columns: str) -> DataFrame:
    """Select and impute the given columns. Imputation is per column, so no others are read."""
    selected = loans.select(*columns)
    return apply_fills(selected, default_fill_values(selected))


def fill_loans(loans: DataFrame) -> ReportedTable:
    """Fill numeric nulls with 0 and categorical nulls with the mode, then validate the result.

    The report profiles missing values before imputation. Modes are computed only for columns
    with missing values, which avoids aggregating a fully populated ID column.
    """
    profile = missing_profile(loans)
    profile_rows = profile.collect()
    fill_values = default_fill_values(
        loans.select(*(row.column_name for row in profile_rows if row.n_missing))
    )
    filled = apply_fills(loans, fill_values)
    require_no_nulls(filled, [name for name in fill_values if name != "issue_date"])
    return ReportedTable(
        filled, local_frame(loans.sparkSession, profile_rows, profile.schema)
    )


def with_history_grade(filled: DataFrame) -> DataFrame:
    """Add ``letter_grade`` using the history table's grading scale."""
    return filled.withColumn("letter_grade", history_letter_grade(col("grade")))


def add_lag_columns(graded: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add the previous loan's date and amount, partitioned by grade and by (state, grade)."""
    return with_lag_columns(graded, LOAN_SORT_COLUMNS, LAG_SPECS, n_rows)


def fit_codebook(filled: DataFrame) -> Codebook:
    """Fit a codebook on the available columns to encode, ordered by descending frequency."""
    columns = [
        name
        for name in (*ENCODED_COLUMN_NAMES, *ONE_HOT_COLUMNS)
        if name in filled.columns
    ]
    return Codebook.fit(filled, columns, by_frequency=True)


def with_encoded_columns(graded: DataFrame, codebook: Codebook) -> DataFrame:
    """Add employment length in years and the frequency-encoded columns."""
    years = employment_years(col("emp_length"))
    return codebook.encode(
        graded.withColumn("emp_length_encoded", years), FREQUENCY_ENCODED_COLUMNS
    )


def encode_loans(graded: DataFrame, codebook: Codebook) -> DataFrame:
    """Apply ``with_encoded_columns``, then one-hot encode ``ONE_HOT_COLUMNS``."""
    encoded = with_encoded_columns(graded, codebook)
    reordered = insert_after(
        encoded, "purpose_encoded", {"letter_grade": col("letter_grade")}
    )
    return one_hot_encode(reordered, codebook.flag_values(ONE_HOT_COLUMNS))


@dataclass(frozen=True)
class HistoryStages:
    """Lazily evaluated DataFrames for the three stages of the history job."""

    filled: DataFrame
    encoded: DataFrame
    history: DataFrame
    codebook: Codebook

    def create_views(self) -> None:
        """Register the ``loans_filled``, ``loans_encoded`` and ``loans_history`` temp views."""
        self.filled.createOrReplaceTempView("loans_filled")
        self.encoded.createOrReplaceTempView("loans_encoded")
        self.history.createOrReplaceTempView("loans_history")

    def tables(self) -> EncodedTable:
        """Return the history without its encoded source columns, and a lookup to restore them."""
        return EncodedTable(
            self.history.drop(*ENCODED_COLUMN_NAMES),
            build_history_lookup(self.codebook),
        )


def build_history_lookup(codebook: Codebook) -> DataFrame:
    """Build the original-to-encoded lookup table without rescanning the loans.

    An imputed column contains nulls only if it is entirely null; the grade always has a value.
    """
    column_name = col("column_name")
    original = col("original")
    encoded = (
        when(column_name == "grade", history_letter_grade(original.try_cast("bigint")))
        .when(column_name == "emp_length", employment_years(original).cast("string"))
        .otherwise(col("code").cast("string"))
    )
    entries = codebook.entries(*ENCODED_COLUMN_NAMES).select(
        column_name, original, encoded.alias("encoded")
    )
    sizes = codebook.sizes()
    null_entries = [
        (column, None, None)
        for column in ENCODED_COLUMN_NAMES
        if sizes and column not in sizes
    ]
    schema = "column_name string, original string, encoded string"
    return entries.union(local_frame(entries.sparkSession, null_entries, schema))


def build_history(loans: DataFrame) -> HistoryStages:
    """Fit fill values and encodings on raw loans and define all stages.

    Lags are added before encoding to keep the one-hot columns out of the single shuffle.
    """
    filled, profile = fill_loans(loans)
    graded = with_history_grade(filled)
    n_rows = profile.first().n_rows
    codebook, lagged = run_concurrently(
        loans.sparkSession,
        lambda: fit_codebook(filled),
        lambda: add_lag_columns(graded, n_rows),
    )
    encoded = encode_loans(graded, codebook)
    history = select_columns(
        encode_loans(lagged, codebook), [*encoded.columns, *LAG_COLUMNS]
    )
    return HistoryStages(filled, encoded, history, codebook)
