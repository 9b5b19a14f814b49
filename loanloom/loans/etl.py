"""The two entry points for end-to-end ETL from raw loans to warehouse tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.loans.dashboard import PANELS, union_panels, save_dashboard
from loanloom.loans.ingest import Dialect, ingest_loans, is_csv, read_loans
from loanloom.loans.model_ready import prepare_loans
from loanloom.operators.columns import union_with_label
from loanloom.plans.concurrency import run_concurrently
from loanloom.plans.stages import run_stages
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import read_all, read_validated, save_parquet
from loanloom.sources.schemas import CSV_RECORDS, LOANS
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_if_missing(
    spark: SparkSession,
    source: str,
    folder: str,
    warehouse: Warehouse,
    loans_table: str,
    lookup_table: str,
    dialect: Dialect = Dialect(),
) -> bool:
    """Load the model-ready and lookup tables from raw CSV, skipping completed steps.

    The source is CSV files or a table of CSV records. Both outputs are rebuilt unless both are
    complete and from the same build; each is then loaded unless its table exists. Returns whether
    the outputs were rebuilt.
    """
    needs_rebuild = not EncodedTable.csv_is_complete(spark, folder)
    if needs_rebuild:
        loans = _stage_accepted_loans(spark, source, f"{folder}/ingest", dialect)
        prepare_loans(loans).tables().save_csv(folder)
    else:
        log.info("reusing the saved outputs in %s", folder)

    saved = EncodedTable.read_csv(spark, folder)
    run_concurrently(
        spark,
        lambda: warehouse.load_if_absent(loans_table, saved.rows),
        lambda: warehouse.load_if_absent(lookup_table, saved.lookup),
    )
    return needs_rebuild


def _stage_accepted_loans(
    spark: SparkSession, source: str, folder: str, dialect: Dialect
) -> DataFrame:
    """Validate and parse the CSV once, so each scan during fitting reads only the data it needs."""
    if is_csv(source):
        return read_loans(spark, source, dialect, folder)
    records = read_validated(spark, source, CSV_RECORDS)
    return ingest_loans(records, folder, dialect).accepted.drop("record_id")


@dataclass(frozen=True)
class LoanEtl:
    """The scheduled ETL job. Stages share data only through outputs saved under ``folder``."""

    spark: SparkSession
    source: str
    folder: str
    warehouse: Warehouse
    loans_table: str
    lookup_table: str
    publish_to: str | None = None
    dialect: Dialect = Dialect()

    def run(self) -> DataFrame:
        """Run all stages, or resume an interrupted run, and return the ``summary``."""
        stages = {
            "extract": self.extract,
            "transform": self.transform,
            "publish": self.publish,
            "load": self.load,
            "dashboard": self.dashboard,
        }
        run_key = f"{self.source} to {self.loans_table} and {self.lookup_table}"
        run_stages(self.spark, stages, f"{self.folder}/progress.json", run_key)
        return self.summary()

    def extract(self) -> None:
        """Copy the raw loans to staging so downstream scans read a consistent snapshot.

        Invalid CSV records are quarantined under ``ingest``.
        """
        raw = read_loans(self.spark, self.source, self.dialect, f"{self.folder}/ingest")
        staged = save_parquet(raw, f"{self.folder}/staging")
        n_raw, n_staged = run_concurrently(self.spark, raw.count, staged.count)
        if n_raw != n_staged:
            raise RuntimeError(
                f"the source has {n_raw} loans, but {n_staged} were staged"
            )

    def transform(self) -> None:
        """Save the feature, model-ready and lookup tables, along with the fitted rules."""
        prepared = prepare_loans(
            self.spark.read.schema(LOANS).parquet(f"{self.folder}/staging")
        )
        run_concurrently(
            self.spark,
            lambda: save_parquet(prepared.features, f"{self.folder}/features"),
            lambda: prepared.tables().save_parquet(f"{self.folder}/model_ready"),
            lambda: prepared.rules.save(f"{self.folder}/rules"),
        )

    def publish(self) -> None:
        """Publish the model-ready and lookup tables as CSV; the target must not be their source."""
        self._model_ready().save_csv(self.publish_to or f"{self.folder}/published")

    def load(self) -> None:
        """Replace both warehouse tables."""
        tables = self._model_ready()
        run_concurrently(
            self.spark,
            lambda: self.warehouse.replace(self.loans_table, tables.rows),
            lambda: self.warehouse.replace(self.lookup_table, tables.lookup),
        )

    def dashboard(self) -> None:
        """Build the dashboard tables from the saved features."""
        features = self.spark.read.parquet(f"{self.folder}/features")
        save_dashboard(features, f"{self.folder}/dashboard")

    def summary(self) -> DataFrame:
        """Return the dashboard metrics plus a ``loaded`` panel of warehouse table row counts."""
        panels = union_panels(read_all(self.spark, PANELS, f"{self.folder}/dashboard"))
        counts = {
            category: self.warehouse.read(name).selectExpr(
                "'loaded' AS panel", "'all' AS group_value", "count(*) AS n_rows"
            )
            for category, name in {
                "loans": self.loans_table,
                "lookup": self.lookup_table,
            }.items()
        }
        return panels.unionByName(
            union_with_label(counts, "category"), allowMissingColumns=True
        )

    def _model_ready(self) -> EncodedTable:
        return EncodedTable.read_parquet(self.spark, f"{self.folder}/model_ready")
