"""Tests for imputation, risk and segmentation models, using simple baselines and held-out rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from loanloom.datasets.permits import impute_costs_by_model
from loanloom.loans import rates, risk
from loanloom.loans.model_ready import SCALED_COLUMNS, UNPAID_STATUSES, prepare_loans
from loanloom.loans.segments import segment_loans
from loanloom.plans.workspace import checkpoint
from loanloom.queries import models
from loanloom.sources.parquet import read_table

POINT_SCHEMA = ", ".join(
    ["loan_id int", *(f"{name} double" for name in SCALED_COLUMNS)]
)


@pytest.fixture(scope="module")
def loans(spark, sample_dir):
    return read_table(spark, sample_dir, "loans")


@pytest.fixture(scope="module")
def model_ready(loans):
    return checkpoint(prepare_loans(loans).model_ready())


def compute_rank_auc(scores, labels):
    n_positive = labels.sum()
    u_statistic = (
        scores.rank(na_option="top")[labels == 1].sum()
        - n_positive * (n_positive + 1) / 2
    )
    return u_statistic / (n_positive * (len(labels) - n_positive))


def test_predicted_rates_outperform_grade_means_on_held_out_loans(loans):
    masked_df = loans.withColumn(
        "int_rate", expr("if(loan_id % 4 = 0, NULL, int_rate)")
    )
    pdf = (
        rates.fill_by_model(masked_df).toPandas().merge(loans.toPandas(), on="loan_id")
    )
    pdf["grade_mean"] = pdf.groupby("grade", dropna=False).known_rate.transform("mean")
    held_out_pdf = pdf[pdf.imputed & pdf.int_rate.between(0, 1, inclusive="neither")]
    mae = (
        held_out_pdf[["filled_rate", "grade_mean"]]
        .sub(held_out_pdf.int_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.filled_rate < mae.grade_mean
    assert pdf.predicted_rate.between(pdf.known_rate.min(), pdf.known_rate.max()).all()
    feature_groups = pdf.groupby(["grade", "term", "issue_date"], dropna=False)
    assert feature_groups.predicted_rate.nunique().max() == 1


def test_predicted_costs_match_median_baseline_on_held_out_permits(spark, sample_dir):
    permits_df = read_table(spark, sample_dir, "permits")
    masked_cost = expr("if(permit_id % 4 = 0, NULL, estimated_cost)")
    imputed_pdf = impute_costs_by_model(
        permits_df.withColumn("estimated_cost", masked_cost)
    ).toPandas()
    pdf = imputed_pdf.merge(permits_df.toPandas(), on="permit_id")
    type_groups = pdf.groupby("permit_type_definition", dropna=False)
    pdf["type_median"] = type_groups.known_cost.transform("median")
    ratios = pdf[["predicted_cost", "type_median"]].div(pdf.estimated_cost, axis=0)
    log_errors = np.log(ratios).abs()
    train_error, held_out_error = (
        log_errors[pdf.known_cost.notna() == is_train].mean()
        for is_train in (True, False)
    )
    assert train_error.predicted_cost <= train_error.type_median
    assert held_out_error.predicted_cost <= 1.02 * held_out_error.type_median
    assert (pdf.predicted_cost > 0).all()
    assert pdf.filled_cost.equals(pdf.known_cost.fillna(pdf.predicted_cost))


def test_risk_model_auc_exceeds_grade_baseline_on_recent_loans(
    spark, loans, model_ready, tmp_path
):
    scored_df, report_df = risk.score_recent_loans(
        model_ready, f"{tmp_path}/model.json", 2019
    )
    grades_df = model_ready.where("issue_year >= 2019").select(
        "loan_id", "letter_grade"
    )
    recent_pdf = grades_df.join(
        loans.dropna(subset="loan_status"), "loan_id"
    ).toPandas()
    pdf = scored_df.toPandas().merge(
        recent_pdf, on="loan_id", how="outer", validate="1:1"
    )

    assert pdf.risk.between(0, 1).all()
    assert (pdf.unpaid == pdf.loan_status.str.strip().isin(UNPAID_STATUSES)).all()
    auc = compute_rank_auc(pdf.risk, pdf.unpaid)
    assert auc > compute_rank_auc(pdf.letter_grade, pdf.unpaid)
    assert report_df.first().area_under_roc == pytest.approx(auc, abs=1e-9)
    feature_means = risk.RiskModel.load(spark, f"{tmp_path}/model.json").means
    assert not [
        name
        for name in feature_means
        if name.startswith("loan_status") or name == "loan_id"
    ]


def test_auc_is_one_for_perfectly_ranked_near_zero_scores(frame):
    scored_df = frame(
        "unpaid int, risk double", [(int(n >= 30), n * 1e-9) for n in range(40)]
    )
    assert risk.area_under_roc(scored_df) == 1


def test_held_out_loan_statuses_do_not_leak_into_risk_scores(model_ready, tmp_path):
    flag_swaps = {"loan_status_current": "loan_status_charged_off"}
    flag_swaps |= {target: source for source, target in flag_swaps.items()}
    swapped_df = model_ready.withColumns(
        {
            name: expr(f"if(issue_year >= 2019, {other}, {name})")
            for name, other in flag_swaps.items()
        }
    ).to(model_ready.schema)
    original_pdf, swapped_pdf = (
        risk.score_recent_loans(df, f"{tmp_path}/model", 2019)
        .rows.orderBy("loan_id")
        .toPandas()
        for df in (model_ready, swapped_df)
    )
    assert not original_pdf.unpaid.equals(swapped_pdf.unpaid)
    assert original_pdf.risk.tolist() == pytest.approx(
        swapped_pdf.risk.tolist(), abs=1e-6
    )


def test_segments_are_compact_and_centroids_are_saved(model_ready, tmp_path):
    points_pdf = model_ready.select("loan_id", *SCALED_COLUMNS).dropna().toPandas()
    pdf = (
        segment_loans(model_ready, str(tmp_path))
        .toPandas()
        .merge(points_pdf, how="outer")
    )
    features = pdf[list(SCALED_COLUMNS)]
    segments = pdf.segment.to_numpy()
    centroids = features.groupby(segments).mean().to_numpy()
    distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)

    assert set(segments) == {0, 1, 2, 3, 4}
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(pdf)), segments]
    )
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    assert (pdf.distance**2).sum() < 0.5 * (
        (features - features.mean()) ** 2
    ).sum().sum()
    saved_pdf = pd.read_parquet(tmp_path)
    assert saved_pdf[list(SCALED_COLUMNS)].to_numpy() == pytest.approx(centroids)
    assert saved_pdf.n_loans.tolist() == np.bincount(segments).tolist()


@pytest.mark.parametrize("n_points", [2, 5])
def test_each_distinct_point_gets_own_segment_despite_many_duplicates(
    frame, tmp_path, n_points
):
    coords = [0.1] * 500 + [10.0**-power for power in range(2, n_points + 1)]
    df = frame(
        POINT_SCHEMA, [(n, coord, 0.0, 0.0, 0.0, 0.0) for n, coord in enumerate(coords)]
    )
    pdf = segment_loans(df, str(tmp_path)).toPandas()
    assert pdf.segment.nunique() == n_points and pdf.segment.between(0, 4).all()
    assert pdf.distance.max() < 1e-9


@pytest.mark.parametrize("tables", ["odd_dir", "all_null_dir"])
def test_models_handle_edge_case_and_all_null_tables(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    has_values = tables == "odd_dir"
    predicted_rates = (
        models.rate_imputation_model(spark, data_dir).toPandas().predicted_rate
    )
    predicted_costs = (
        models.permit_cost_model(spark, data_dir).toPandas().predicted_cost
    )
    assert (predicted_rates.between(0, 1) == has_values).all() and np.isfinite(
        predicted_costs
    ).all()
    scores = models.unpaid_risk_model(spark, data_dir).toPandas().risk
    assert scores.between(0, 1).all() and scores.empty != has_values
    segments = models.borrower_segments(spark, data_dir).toPandas().segment
    assert segments.nunique() == (5 if has_values else 0)
