"""Imputation, risk scoring and segmentation queries fitted on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.datasets.permits import impute_costs_by_model
from loanloom.loans import rates
from loanloom.loans.model_ready import fit_numeric_features, prepare_loans
from loanloom.loans.risk import score_recent_loans
from loanloom.loans.segments import segment_loans
from loanloom.operators.scaling import standardize
from loanloom.plans.workspace import unique_folder
from loanloom.sources.parquet import read_table, save_report_and_get_rows


def rate_fill_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute interest rates with the median for loans of the same grade and state."""
    return rates.fill_by_grade_and_state(read_table(spark, data_dir, "loans"))


def rate_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and implausible interest rates from grade, term and issue date."""
    return rates.fill_by_model(read_table(spark, data_dir, "loans"))


def permit_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing permit costs from type, construction and neighbourhood."""
    return impute_costs_by_model(read_table(spark, data_dir, "permits"))


def unpaid_risk_model(
    spark: SparkSession, data_dir: str, from_year: int = 2019
) -> DataFrame:
    """Score the non-payment risk of recent loans with a model trained on earlier loans."""
    model_ready_df = prepare_loans(read_table(spark, data_dir, "loans")).model_ready()
    scored = score_recent_loans(
        model_ready_df, f"{unique_folder(spark, 'risk')}/model.json", from_year
    )
    return save_report_and_get_rows(scored, "risk")


def borrower_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster loans into segments by income, balances, amount and installment."""
    _, features_df, scaler_stats = fit_numeric_features(
        read_table(spark, data_dir, "loans")
    )
    return segment_loans(
        standardize(features_df, scaler_stats),
        unique_folder(spark, "segments"),
        n_segments,
    )
