"""Read raw loans and ingest CSV files, quarantining invalid records for the data provider."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, when
from pyspark.sql.types import StructType

from loanloom.functions.dates import get_date_formats, parse_date
from loanloom.functions.text import strip
from loanloom.operators.columns import move_key_to_front, normalize_column_names
from loanloom.operators.joins import join_lookup
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.workspace import checkpoint, unique_folder
from loanloom.sources.csv_lines import read_records
from loanloom.sources.csv_records import accepted_records, file_report, rejected_records
from loanloom.sources.csv_values import NULL_TOKENS
from loanloom.sources.parquet import select_declared_columns, save_all
from loanloom.sources.schemas import LOANS
from loanloom.sources.storage import write_json

log = logging.getLogger(__name__)

# CSV files follow the loan table's column order, except that the key is the twelfth column.
_KEY, *_OTHERS = LOANS.fields
CSV_SCHEMA = StructType([*_OTHERS[:11], _KEY, *_OTHERS[11:]])
CSV_HEADER = (
    "Customer Id,Emp Title,Emp Length,Home Ownership,Annual Inc,Annual Inc Joint,"
    "Verification Status,Zip Code,Addr State,Avg Cur Bal,Tot Cur Bal,Loan Id,Loan Status,"
    "Loan Amount,State,Funded Amount,Term,Int Rate,Grade,Issue Date,Pymnt Plan,Type,Purpose,"
    "Description"
).split(",")


@dataclass(frozen=True)
class Dialect:
    """A provider's null tokens and its date formats beyond the default (``7 March 2015``)."""

    date_forms: Sequence[str] = ()
    null_words: Collection[str] = NULL_TOKENS

    def restate_dates(self, loans: DataFrame) -> DataFrame:
        """Normalize issue dates to the default format and convert custom null tokens to null.

        Values matching none of the provider's formats or tokens are left unchanged.
        """
        stripped = strip("issue_date")
        normalized = col("issue_date")
        if self.date_forms:
            parsed_date = parse_date(stripped, *get_date_formats(self.date_forms))
            normalized = coalesce(date_format(parsed_date, "dd MMMM yyyy"), normalized)
        if custom_null_tokens := sorted(set(self.null_words) - set(NULL_TOKENS)):
            normalized = when(~stripped.isin(custom_null_tokens), normalized)
        return loans.withColumn("issue_date", normalized)


def is_csv(path: str) -> bool:
    """Return whether a file, folder or glob has a CSV extension. Otherwise, Parquet is assumed."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_loans(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    ingest_folder: str | None = None,
) -> DataFrame:
    """Read raw loans from Parquet or from CSV files with a header row.

    Parquet columns may use either the CSV header names or the table's column names. CSV files go
    through ``ingest_loan_files``, which writes to ``ingest_folder`` or, by default, under the
    shared folder. Raises ``ValueError`` if no CSV file has the expected header.
    """
    if is_csv(path):
        folder = ingest_folder or unique_folder(spark, "ingest")
        ingested = ingest_loan_files(spark, path, folder, dialect)
        if ingested.files.filter("header_matches").isEmpty():
            raise ValueError(f"{path} does not have the expected header")
        return ingested.accepted.drop("record_id")
    raw = spark.read.parquet(path)
    renamed = raw.toDF(*normalize_column_names(raw.columns)).withColumnRenamed(
        "type", "loan_type"
    )
    return dialect.restate_dates(select_declared_columns(renamed, LOANS, path))


def get_accepted_loans(records: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return valid records as typed loans with record ID and file name. Supports streaming."""
    accepted = accepted_records(records, CSV_SCHEMA, "loan_id", dialect.null_words)
    return move_key_to_front(dialect.restate_dates(accepted), "record_id", "loan_id")


def get_rejected_loans(records: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return invalid data records with their location and rejection reason. Supports streaming."""
    return rejected_records(records, CSV_SCHEMA, "loan_id", dialect.null_words)


@dataclass(frozen=True)
class IngestedLoans:
    """Saved ingestion outputs: typed rows, quarantined records, a per-file report and counts."""

    accepted: DataFrame
    rejected: DataFrame
    files: DataFrame
    counts: dict[str, int]


def ingest_loans(
    records: DataFrame, folder: str, dialect: Dialect = Dialect()
) -> IngestedLoans:
    """Replace the outputs, warn of unexpected headers and check that no record was lost."""
    files = file_report(records, CSV_HEADER)
    return _save_outputs(
        get_accepted_loans(records, dialect),
        get_rejected_loans(records, dialect),
        files,
        folder,
    )


def ingest_loan_files(
    spark: SparkSession, path: str, folder: str, dialect: Dialect = Dialect()
) -> IngestedLoans:
    """Read the CSV files at ``path`` and ingest them as in ``ingest_loans``.

    A header mismatch quarantines all of that file's records with the reason ``header``.
    """
    records = read_records(spark, path)
    files = checkpoint(file_report(records, CSV_HEADER))
    joined = join_lookup(records, files, ["file_name"])
    valid_header_records = joined.filter("header_matches")
    invalid_header_records = joined.filter(
        "line_no > 0 AND NOT header_matches"
    ).selectExpr("record_id", "file_name", "line_no", "'header'", "NULL", "record_text")
    rejected = get_rejected_loans(valid_header_records, dialect).union(
        invalid_header_records
    )
    return _save_outputs(
        get_accepted_loans(valid_header_records, dialect), rejected, files, folder
    )


def _save_outputs(
    accepted: DataFrame, rejected: DataFrame, files: DataFrame, folder: str
) -> IngestedLoans:
    spark = files.sparkSession
    outputs = {
        "accepted": lambda: accepted.drop("file_name"),
        "rejected": lambda: rejected,
        "files": lambda: files,
    }
    saved = save_all(spark, outputs, folder)

    totals = saved["files"].selectExpr(
        "nvl(sum(n_records), 0)", "count_if(NOT header_matches)"
    )
    n_accepted, n_rejected, (n_read, n_invalid_headers) = run_concurrently(
        spark, saved["accepted"].count, saved["rejected"].count, totals.first
    )
    if n_invalid_headers:
        log.warning(
            "%d files lack the expected header; see %s/files", n_invalid_headers, folder
        )
    if n_accepted + n_rejected != n_read:
        raise RuntimeError(
            f"{n_read} records were read, but {n_accepted + n_rejected} were saved"
        )
    log.info(
        "%d of %d records were set aside in %s/rejected", n_rejected, n_read, folder
    )
    counts = {"n_read": n_read, "n_loaded": n_accepted, "n_quarantined": n_rejected}
    write_json(spark, f"{folder}/counts.json", counts)
    return IngestedLoans(**saved, counts=counts)
