"""Building permit cleaning, and statistics for choosing a cost imputation strategy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.operators.columns import ReportedTable, nullify_non_finite
from loanloom.operators.distributions import Bins, histograms
from loanloom.operators.frequencies import shares_within_group, value_counts
from loanloom.operators.imputation import fill_group_median
from loanloom.operators.median_model import MedianModel
from loanloom.operators.missing import missing_by_stage
from loanloom.operators.quantiles import quartiles
from loanloom.operators.summaries import group_stats
from loanloom.plans.concurrency import run_concurrently
from loanloom.sources.csv_files import read_saved_csv, save_csv
from loanloom.sources.parquet import save_report

PERMIT_TYPE = "permit_type_definition"
CONSTRUCTION_TYPE = "existing_construction_type"
COST = "estimated_cost"

# Rarely populated columns, dropped in the last cleaning step.
SPARSE_COLUMNS = (
    "unit_suffix",
    "voluntary_soft_story_retrofit",
    "tidf_compliance",
    "site_permit",
    "structural_notification",
)


def filter_permits_with_location(permits: DataFrame) -> DataFrame:
    """Keep permits that have a ZIP code and drop the sparse ``street_number_suffix`` column."""
    return permits.drop("street_number_suffix").filter("zipcode IS NOT NULL")


@dataclass(frozen=True)
class PermitStages:
    """Permits at each cleaning stage: raw, filtered to rows with a location, and fully cleaned."""

    raw: DataFrame
    kept: DataFrame
    final: DataFrame

    @classmethod
    def of(cls, permits: DataFrame) -> PermitStages:
        """Build the stages, imputing missing costs with the median for each permit type."""
        filtered_df = filter_permits_with_location(permits)
        imputed_df = fill_group_median(filtered_df, [PERMIT_TYPE], COST)
        return cls(permits, filtered_df, imputed_df.drop(*SPARSE_COLUMNS))

    def missing_shares(self) -> DataFrame:
        """Return the percentage of missing values in each raw column at every stage."""
        return missing_by_stage(
            {"raw": self.raw, "kept": self.kept, "final": self.final}
        )


def clean_permits(permits: DataFrame, path: str) -> ReportedTable:
    """Write the cleaned permits as CSV, alongside a report of missing values per stage."""
    spark = permits.sparkSession
    stages = PermitStages.of(permits)
    _, report_df = run_concurrently(
        spark,
        lambda: save_csv(stages.final, path),
        lambda: save_report(stages.missing_shares(), beside=path),
    )
    return ReportedTable(read_saved_csv(spark, path, empty_as_null=True), report_df)


def count_by_imputation_key(permits: DataFrame) -> DataFrame:
    """Count permits with a location per candidate cost imputation key: type and neighbourhood."""
    counts_df = value_counts(
        filter_permits_with_location(permits), [PERMIT_TYPE, "neighborhood"]
    )
    return shares_within_group(counts_df, "column_name", "value").selectExpr(
        "column_name", "value AS category", "n_rows AS n_permits", "share_pct"
    )


def cost_by_group(permits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean and median cost per group; a large difference favours median imputation."""
    renames = {
        "n_values": "n_costs",
        "mean_value": "mean_cost",
        "median_value": "median_cost",
    }
    return group_stats(
        filter_permits_with_location(permits), keys, COST
    ).withColumnsRenamed(renames)


def cost_series(permits: DataFrame) -> DataFrame:
    """Return three cost columns for permits with a location.

    ``kept`` is the original cost, ``demolitions`` is the cost for demolition permits only, and
    ``filled`` is the cost after imputing the median for each permit type.
    """
    costs_df = filter_permits_with_location(permits).selectExpr(
        PERMIT_TYPE,
        f"{COST} AS kept",
        f"if({PERMIT_TYPE} = 'demolitions', {COST}, NULL) AS demolitions",
        f"{COST} AS filled",
    )
    return fill_group_median(costs_df, [PERMIT_TYPE], "filled").drop(PERMIT_TYPE)


def cost_histograms(permits: DataFrame) -> DataFrame:
    """Compute a histogram per cost series to show how imputation affects the distribution."""
    series_df = cost_series(permits)
    bins = {
        name: Bins.coarse(summary)
        for name, summary in quartiles(series_df, series_df.columns).items()
        if summary.minimum < summary.maximum
    }
    return histograms(series_df, bins, keep_empty=True).selectExpr(
        "column_name AS series",
        "int(bin_no) AS bin_no",
        "bin_start",
        "n_values",
        "density",
    )


def impute_costs_by_model(permits: DataFrame) -> DataFrame:
    """Impute missing or non-positive costs from permit type, construction type and neighbourhood.

    Only permits with a location are returned. Costs are highly skewed, so the model is fitted on
    log cost, giving each category a multiplicative effect.
    """
    feature_columns = [PERMIT_TYPE, CONSTRUCTION_TYPE, "neighborhood"]
    input_df = nullify_non_finite(filter_permits_with_location(permits)).selectExpr(
        "permit_id",
        *feature_columns,
        f"if({COST} > 0, {COST}, NULL) AS known_cost",
        f"ln({COST}) AS log",
    )
    predictions_df = MedianModel.fit(input_df, "log", feature_columns).predict(
        input_df, "predicted_log"
    )
    return predictions_df.selectExpr(
        "permit_id",
        "known_cost",
        "exp(predicted_log) AS predicted_cost",
        "coalesce(known_cost, exp(predicted_log)) AS filled_cost",
    )
