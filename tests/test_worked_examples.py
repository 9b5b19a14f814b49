"""Test reports and standard queries on small tables with hand-calculated expected results."""

import datetime

import pytest

from loanloom.datasets import fares, passengers, permits, trips
from loanloom.loans import history
from loanloom.loans.cleaning import clean_loans
from loanloom.loans.features import add_features, build_amortization_schedule
from loanloom.loans.model_ready import prepare_loans
from loanloom.loans.model_ready_reports import build_standard_reports
from loanloom.operators.consistency import column_dependencies
from loanloom.operators.date_text import normalize_dates
from loanloom.operators.drift import drift_report
from loanloom.plans.workspace import unique_name
from loanloom.queries import analytics
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.warehouse import CatalogWarehouse
from tests.support import assert_same_rows, collect_sorted_rows, create_table_df

# Q1 is 11 and Q3 is 13, so the IQR fences are 8 and 16.
VALUES_WITH_TWO_OUTLIERS = [1.0, 11.0, 12.0, 13.0, 50.0]
FENCE_COLUMNS = ("lower_fence", "upper_fence", "n_low", "n_high")


def test_standard_reports_require_only_saved_tables(spark, tmp_path):
    # Amounts and incomes take two values equally often, so their z-scores are -1 and 1.
    columns = "loan_id state grade loan_amount annual_inc int_rate loan_status issue_date".split()
    rows = [
        (1, "ca", 1, 100.0, 10.0, 0.11, "Current", "1 May 2014"),
        (2, "CA", 7, 300.0, 30.0, 0.13, "Default", "1 May 2015"),
        (3, "CA", 8, 300.0, 30.0, 0.12, "Charged Off", "1 May 2018"),
        (4, "NY", 1, 100.0, 10.0, 0.10, "Default", "1 May 2016"),
    ]
    loans_df = create_table_df(
        spark, "loans", [dict(zip(columns, row)) for row in rows]
    )
    saved_path = f"{tmp_path}/t"
    prepare_loans(loans_df).tables().save_parquet(saved_path)

    reports_df = build_standard_reports(
        EncodedTable.read_saved(spark, saved_path), f"{tmp_path}/out"
    )
    assert_same_rows(
        reports_df.collect(),
        [
            *(
                ("largest_loans", loan_id, None, z)
                for loan_id, z in zip("1234", (-1.0, 1.0, 1.0, -1.0))
            ),
            ("avg_income_by_state", "CA", None, 1 / 3),
            ("avg_income_by_state", "NY", None, -1.0),
            ("highest_rate_state", "CA", None, 0.13),
            ("lowest_rate_state", "NY", None, 0.10),
            ("top_grade_by_state", "CA", "B", 2.0),
            ("top_grade_by_state", "NY", "A", 1.0),
            ("most_unpaid_state", "CA", None, 2.0),
            ("avg_amount_in_years", "all", None, 1 / 3),
        ],
    )
    largest_df = analytics.largest_loans(spark, "no such folder", saved=saved_path)
    assert collect_sorted_rows(largest_df, "place", "loan_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 4),
    ]

    (tmp_path / "t/lookup/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="lookup"):
        EncodedTable.read_saved(spark, saved_path)


def test_amortization_schedule_repays_principal(spark):
    loan = {
        "loan_id": 1,
        "grade": 1,
        "term": "36 months",
        "loan_amount": 1000.0,
        "int_rate": 0.12,
    }
    schedule_df = build_amortization_schedule(
        add_features(create_table_df(spark, "loans", [loan]))
    )
    payments = collect_sorted_rows(
        schedule_df, "payment_no", "opening_balance", "interest", "principal"
    )
    assert payments[0] == pytest.approx((1, 1000, 10, 23.2143), abs=1e-4)
    assert payments[1] == pytest.approx((2, 976.7857, 9.7679, 23.4465), abs=1e-4)
    assert payments[-1] == pytest.approx((36, 32.8855, 0.3289, 32.8855), abs=1e-4)


def test_outlier_reports(spark):
    loans_df = create_table_df(
        spark, "loans", [{"annual_inc": value} for value in VALUES_WITH_TWO_OUTLIERS]
    )
    fares_df = create_table_df(
        spark, "fares", [{"fare_amount": value} for value in VALUES_WITH_TWO_OUTLIERS]
    )
    income_report_df = clean_loans(loans_df).report.filter("column_name = 'annual_inc'")
    for report_df in (income_report_df, fares.replace_fare_outliers(fares_df).report):
        assert collect_sorted_rows(report_df, *FENCE_COLUMNS) == [(8, 16, 1, 1)]


def test_missing_value_reports(spark, tmp_path):
    loan_report_df = history.fill_loans(
        create_table_df(spark, "loans", [{"state": "CA"}, {}, {}, {}])
    ).report
    assert collect_sorted_rows(
        loan_report_df.filter("column_name = 'state'"), "n_missing", "missing_pct"
    ) == [(3, 75)]

    trips.clean_trips(
        create_table_df(spark, "taxi_trips", [{"payment_type": 2}, {}]),
        f"{tmp_path}/trips",
    )
    trip_report_df = spark.read.parquet(f"{tmp_path}/trips_report")
    assert [row[-1] for row in collect_sorted_rows(trip_report_df)] == [
        0,
        0,
        0,
        2,
        2,
        1,
    ]

    permit_with_zip = {"zipcode": 1, "permit_type_definition": "sign"}
    raw_df = create_table_df(
        spark,
        "permits",
        [{**permit_with_zip, "estimated_cost": 5.0}, permit_with_zip, {}, {}],
    )
    permit_report_df = permits.clean_permits(raw_df, f"{tmp_path}/permits").report
    cost_report_df = permit_report_df.filter("column_name = 'estimated_cost'")
    assert collect_sorted_rows(cost_report_df, "raw_pct", "kept_pct", "final_pct") == [
        (75, 50, 0)
    ]


def test_passenger_load_report(spark):
    rows = [{"record_id": n, "line_no": n, "record_text": "1,A"} for n in range(4)]
    records_df = create_table_df(spark, "passenger_csv", rows)
    warehouse = CatalogWarehouse(spark)
    assert collect_sorted_rows(
        passengers.load_passengers(records_df, warehouse, unique_name("t")).report
    ) == [(3,)]


def test_normalize_dates_handles_all_formats_and_invalid_values(frame):
    inputs_by_outcome = {
        "iso": ["2015-03-07", "2015-3-7"],
        "day_month": ["\xa007 MARCH 2015\t"],
        "month_day": ["march 7, 2015"],
        "slashes": ["3/7/2015"],
        "missing": [None, " ", " soon"],
        "unreadable": [
            "Soon",
            "2015-2-29",
            "0000-1-1",
            "7  March 2015",
            "7 Mar 2015",
            "13/7/2015",
        ],
    }
    raw_df = frame(
        "day string", [text for inputs in inputs_by_outcome.values() for text in inputs]
    )
    normalized_df, report_df = normalize_dates(raw_df, "day", null_words=["soon"])
    for parsed_date, text, outcome in normalized_df.collect():
        assert text in inputs_by_outcome[outcome]
        assert parsed_date == (
            None if outcome in ("missing", "unreadable") else datetime.date(2015, 3, 7)
        )
    assert dict(report_df.collect()) == {
        label: len(inputs) for label, inputs in inputs_by_outcome.items()
    }


def test_drift_report_for_numeric_and_categorical_columns(frame, either_way):
    schema = "x double, kind string, blank int"
    baseline_df = frame(
        schema, [(1.0, "a", 1), (2.0, "a", 1), (3.0, "a", 1), (4.0, "b", 1)]
    )
    current_df = frame(
        schema, [(3.5, "b", None), (9.0, "c", None), (float("nan"), None, None)]
    )
    assert collect_sorted_rows(
        drift_report(baseline_df, current_df, ["x", "blank"], ["kind"])
    ) == [
        ("blank", 4, 0, None, None),
        ("kind", 4, 2, 0.75, 1),
        ("x", 4, 2, 0.75, 1),
    ]


def test_approximate_functional_dependency_of_state_on_zip_code(frame):
    long_zip = "x" * 100
    rows = [
        (long_zip, "CA"),
        (long_zip.upper(), "ca"),
        (long_zip, "NY"),
        ("", "NY"),
        ("3", "NY"),
        (None, "TX"),
    ]
    df = frame("zip string, state string", rows)
    assert collect_sorted_rows(column_dependencies(df, df.columns)) == [
        ("state", "zip", 5, 2, 1, 2, 60),
        ("zip", "state", 5, 3, 1, 1, 80),
    ]
