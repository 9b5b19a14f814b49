"""Tests for loan job outputs, idempotency, failure recovery and incremental loads."""

import csv
import datetime
import random

import pytest

from loanloom.loans import etl, feed, history, history_reports
from loanloom.loans.history_refresh import refresh_history
from loanloom.loans.ingest import CSV_HEADER, CSV_SCHEMA, get_accepted_loans, read_loans
from loanloom.loans.model_ready import ModelReadyRules, prepare_loans
from loanloom.loans.validation import validate_loans
from loanloom.operators.encoding import Codebook, flag_columns, collapse_flags
from loanloom.plans.stages import run_stages
from loanloom.plans.workspace import unique_name
from loanloom.queries import analytics, models, preparation, updates
from loanloom.queries.sql import build_statement
from loanloom.sources.csv_files import save_csv
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.parquet import read_table, table_path
from loanloom.sources.warehouse import CatalogWarehouse
from tests.odd_tables import generate_edge_case_rows, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
    corrupt_ranges_after_first,
    create_table_df,
)

NOON = datetime.datetime(2020, 1, 1, 12)


@pytest.fixture(scope="module")
def loans(spark, odd_dir):
    return read_table(spark, odd_dir, "loans")


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_feed")


@pytest.fixture(scope="module")
def prepared(loans):
    return prepare_loans(loans)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_saved_model_ready_table_is_wide_numeric_and_overwritable(
    spark, prepared, tmp_path
):
    tables = prepared.tables()
    for _ in range(2):
        tables.save_csv(str(tmp_path))
    saved = EncodedTable.read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(saved.rows) == collect_sorted_rows(tables.rows)
    assert collect_sorted_rows(saved.lookup) == collect_sorted_rows(tables.lookup)
    assert {dtype for _, dtype in saved.rows.dtypes} == {"bigint", "int", "double"}
    encoded_categories = set(flag_columns(saved.rows).values())
    assert {("home_ownership", "OWN"), ("home_ownership", "Own")} <= encoded_categories
    with next(tmp_path.glob("rows/part-*")).open() as file:
        assert next(csv.reader(file)) == saved.rows.columns


def test_data_dictionary_describes_every_model_ready_column(
    spark, odd_dir, loans, prepared
):
    features_pdf = prepared.model_ready().drop("loan_id").toPandas()
    dictionary_df = preparation.model_ready_dictionary(spark, odd_dir)
    stats = dictionary_df.drop("source_column", "flag_value").collect()
    assert_same_rows(
        stats, features_pdf.agg(["count", "mean", "min", "max"]).T.itertuples()
    )
    own_entry = dictionary_df.where(
        "source_column = 'home_ownership' AND flag_value = 'Own'"
    ).first()
    assert (
        features_pdf[own_entry.column_name].sum()
        == loans.where("home_ownership = 'Own'").count()
    )


def test_loans_are_rebalanced_evenly_into_eight_files(spark, odd_dir, loans):
    rows_per_file = dict(preparation.loans_rebalance(spark, odd_dir).collect())
    assert (
        sorted(rows_per_file) == list(range(8))
        and sum(rows_per_file.values()) == loans.count()
    )
    assert max(rows_per_file.values()) - min(rows_per_file.values()) <= 1


def test_reloaded_rules_produce_same_table(spark, loans, prepared, tmp_path):
    prepared.rules.save(str(tmp_path))
    actual_df = ModelReadyRules.load(spark, str(tmp_path)).apply(loans)
    expected_df = prepared.model_ready()
    assert actual_df.schema == expected_df.schema and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_deliveries_are_prepared_with_rules_fitted_on_loans(spark, tmp_path):
    rows = generate_edge_case_rows("loans")
    timestamps = {"changed_at": NOON, "received_at": NOON}
    unseen_categories = {
        "state": "ZZ",
        "emp_length": "new",
        "purpose": "new",
        "home_ownership": "NEW",
    }
    feed_rows = [{**row, **timestamps, "delivery_id": row["loan_id"]} for row in rows]
    unseen_row = {
        **unseen_categories,
        **timestamps,
        "delivery_id": -1,
        "loan_id": -1,
        "loan_amount": 1e12,
    }
    write_table(tmp_path, "loans", rows)
    write_table(tmp_path, "loan_feed", [*feed_rows, *feed_rows[:9], unseen_row])

    result_df = updates.feed_model_ready(spark, str(tmp_path))
    known_df = result_df.where("delivery_id = loan_id AND loan_id >= 0").drop(
        "delivery_id"
    )
    assert_matches_sql(
        known_df, connect_duckdb(str(tmp_path)), build_statement("loans_model_ready")
    )
    (new_loan,) = result_df.where("delivery_id = -1").collect()
    assert (new_loan.state, new_loan.emp_length, new_loan.hot_flags) == (
        None,
        None,
        "purpose=other",
    )
    assert abs(new_loan.loan_amount) < 1 and new_loan.int_rate is not None


def test_preparing_deliveries_prunes_description_column(deliveries, prepared):
    plan = get_query_plan(
        prepared.rules.apply(feed.deduplicate_deliveries(deliveries)), "formatted"
    )
    assert "Exchange" in plan and "description" not in plan


def test_build_loads_accepted_records_as_model_ready_table(spark, odd_dir):
    conn = connect_duckdb(odd_dir)
    accepted_sql = f"SELECT * REPLACE (record_id AS loan_id) FROM ({build_statement('loan_csv_ingest')})"
    conn.sql(f"CREATE OR REPLACE VIEW loans AS {accepted_sql}")
    # Loan IDs are not unique, so run the query on record IDs and join the loan IDs back afterwards.
    expected_sql = f"""
        SELECT ready.* REPLACE (typed.loan_id AS loan_id)
        FROM ({build_statement("loans_model_ready")}) ready
        JOIN ({build_statement("loan_csv_ingest")}) typed ON ready.loan_id = typed.record_id"""
    assert_matches_sql(
        preparation.loans_build_if_missing(spark, odd_dir), conn, expected_sql
    )


def test_build_creates_only_missing_outputs(spark, odd_dir, frame, tmp_path):
    warehouse = CatalogWarehouse(spark, f"{tmp_path}/warehouse")
    table_names = unique_name("loans"), unique_name("lookup")

    def build():
        source_path = table_path(odd_dir, "loan_csv")
        return etl.build_if_missing(
            spark, source_path, str(tmp_path), warehouse, *table_names
        )

    warehouse.replace(table_names[1], frame("mine int", [1]))
    assert build()
    initial_mtimes = get_file_mtimes(tmp_path)
    assert not build() and get_file_mtimes(tmp_path) == initial_mtimes

    next(tmp_path.glob("rows/part-*")).unlink()
    assert build()
    save_csv(frame("from_another_build int", [1]), f"{tmp_path}/lookup")
    assert not EncodedTable.csv_is_complete(spark, str(tmp_path))

    n_accepted = get_accepted_loans(read_table(spark, odd_dir, "loan_csv")).count()
    assert warehouse.read(table_names[0]).count() == n_accepted
    assert collect_sorted_rows(warehouse.read(table_names[1])) == [(1,)]


def test_reads_loans_from_csv_or_parquet_with_csv_header_names(spark, tmp_path):
    rows = [
        {
            "loan_id": 1,
            "term": " 36 months",
            "loan_type": "JOINT",
            "description": 'a,\n"b"',
        },
        {"loan_id": 2, "int_rate": 0.125, "pymnt_plan": True, "state": "ca"},
    ]
    expected_df = create_table_df(spark, "loans", rows)
    csv_path = tmp_path / "loans.csv"
    with csv_path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [CSV_HEADER, *(map(row.get, CSV_SCHEMA.names) for row in rows)]
        )
    expected_df.select(*CSV_SCHEMA.names).toDF(*CSV_HEADER).write.parquet(
        f"{tmp_path}/titled"
    )
    for path in (csv_path, tmp_path / "titled"):
        assert collect_sorted_rows(read_loans(spark, str(path))) == collect_sorted_rows(
            expected_df
        )

    warehouse = CatalogWarehouse(spark)
    table_names = (unique_name("loans"), unique_name("lookup"))
    etl.build_if_missing(
        spark, str(csv_path), f"{tmp_path}/out", warehouse, *table_names
    )
    assert collect_sorted_rows(warehouse.read(table_names[0]), "term", "int_rate") == [
        (None, 0.125),
        (36, 0.125),
    ]


def test_stages_are_retried_once_and_resumed(spark, tmp_path):
    calls, failure_counts = [], {"b": 3}

    def make_stage(name):
        def run_stage():
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError("unavailable")

        return run_stage

    def run_pipeline(run_key="key"):
        return run_stages(
            spark, {n: make_stage(n) for n in "abc"}, f"{tmp_path}/progress", run_key
        )

    with pytest.raises(OSError):
        run_pipeline()
    assert run_pipeline() == ["b", "c"] and "".join(calls) == "abbbbc"
    assert run_pipeline() == ["a", "b", "c"]
    failure_counts["c"] = 4
    with pytest.raises(OSError):
        run_pipeline()
    assert run_pipeline("another source") == ["a", "b", "c"]


def test_etl_rejects_publishing_over_source_and_resumes(spark, odd_dir, tmp_path):
    warehouse = CatalogWarehouse(spark, f"{tmp_path}/warehouse")
    table_names = unique_name("loans"), unique_name("lookup")
    job_args = (
        spark,
        table_path(odd_dir, "loans"),
        str(tmp_path),
        warehouse,
        *table_names,
    )
    warehouse.replace(table_names[0], spark.range(3))

    with pytest.raises(ValueError, match="holds the source"):
        etl.LoanEtl(*job_args, publish_to=f"{tmp_path}/model_ready").run()
    initial_mtimes = get_file_mtimes(tmp_path / "model_ready")
    assert_matches_sql(
        etl.LoanEtl(*job_args).run(),
        connect_duckdb(odd_dir),
        build_statement("loans_etl"),
    )

    assert get_file_mtimes(tmp_path / "model_ready") == initial_mtimes
    published = EncodedTable.read_csv(spark, f"{tmp_path}/published")
    for df in (published.rows, warehouse.read(table_names[0])):
        assert_matches_sql(
            collapse_flags(df),
            connect_duckdb(odd_dir),
            build_statement("loans_model_ready"),
        )


def test_invalid_loans_are_quarantined_as_full_records(spark, tmp_path):
    valid_loan = {
        "loan_id": 1,
        "grade": 35,
        "state": "ca",
        "addr_state": "CA",
        "term": " 36 months",
    }
    source_path = write_table(
        tmp_path,
        "loans",
        [valid_loan, {**valid_loan, "loan_id": 2, "grade": 0, "term": "x"}],
    )
    validate_loans(spark, source_path, f"{tmp_path}/quarantine")
    (quarantined_loan,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (quarantined_loan.loan_id, quarantined_loan.state) == (2, "ca")
    assert quarantined_loan.broken_rules == ["grade_range", "term_months"]


@pytest.fixture(scope="module")
def history_stages(loans):
    return history.build_history(loans)


@pytest.mark.parametrize(
    "name",
    [
        "defaults_by_tenure_income",
        "funding_gap_by_grade",
        "amount_by_state_verification",
        "loan_gap_days_by_grade",
        "amount_change_by_state_grade",
    ],
)
def test_history_report_matches_sql_equivalent(spark, loans, history_stages, name):
    history_stages.create_views()
    sql_df = spark.sql(getattr(history_reports, f"{name.upper()}_SQL"))
    report_df = getattr(history_reports, name)(loans)
    assert report_df.dtypes == sql_df.dtypes
    assert_same_rows(report_df.collect(), sql_df.collect())


def test_saved_history_preserves_flag_metadata_and_lookup(
    spark, odd_dir, history_stages, tmp_path
):
    history_stages.tables().save_parquet(str(tmp_path))
    saved = EncodedTable.read_parquet(spark, str(tmp_path))
    conn = connect_duckdb(odd_dir)
    assert_matches_sql(
        collapse_flags(saved.rows, "letter_grade"),
        conn,
        build_statement("loans_history"),
    )
    assert_matches_sql(saved.lookup, conn, build_statement("loans_history_lookup"))


@pytest.mark.parametrize("tables", ["all_null_dir", "empty_dir"])
def test_history_lookup_handles_all_null_and_empty_tables(request, spark, tables):
    folder = request.getfixturevalue(tables)
    lookup_df = (
        history.build_history(read_table(spark, folder, "loans")).tables().lookup
    )
    assert_matches_sql(
        lookup_df, connect_duckdb(folder), build_statement("loans_history_lookup")
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.loans_lookup,
        preparation.loans_history_lookup,
        models.borrower_segments,
    ],
)
def test_queries_without_flags_do_not_collect_vocabulary(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.delattr(Codebook, "flag_values")
    assert not query(spark, odd_dir).isEmpty()


def test_history_breaks_issue_date_ties_by_loan_id(spark):
    rows = [
        {"loan_id": n, "loan_amount": n * 10.0, "issue_date": "1 May 2018"}
        for n in (2, 1, 3)
    ]
    history_df = history.build_history(create_table_df(spark, "loans", rows)).history
    assert collect_sorted_rows(history_df, "loan_id", "prev_loan_amount_grade") == [
        (1, None),
        (2, 10),
        (3, 20),
    ]


def test_sliced_history_matches_reference_sql(spark, odd_dir, large_table_ways):
    sliced_df = preparation.loans_history(spark, odd_dir)
    assert_matches_sql(
        sliced_df, connect_duckdb(odd_dir), build_statement("loans_history")
    )


@pytest.mark.parametrize(
    "query", [analytics.status_share_by_grade, analytics.ownership_share_by_grade]
)
def test_dashboard_query_filters_by_grade(spark, odd_dir, query):
    grade_rows = collect_sorted_rows(query(spark, odd_dir, grade="B"))
    assert grade_rows and grade_rows == collect_sorted_rows(
        query(spark, odd_dir).where("letter_grade = 'B'")
    )


def test_batch_upserts_are_order_independent_and_idempotent(
    odd_dir, loans, deliveries, tmp_path
):
    table = feed.get_or_create_loan_table(loans, str(tmp_path))
    batches = feed.split_by_arrival_time(deliveries, 3)
    assert sum(batch.count() for batch in batches) == deliveries.count()
    for batch in reversed(batches):
        feed.merge_deliveries(table, batch)
    assert feed.merge_deliveries(table, deliveries).count() == 0
    assert_matches_sql(
        table.read().drop("changed_at"),
        connect_duckdb(odd_dir),
        build_statement("loans_upsert"),
    )


def test_label_encodings_can_be_extended_incrementally(
    odd_dir, loans, deliveries, tmp_path
):
    first_batch, _ = feed.split_by_arrival_time(deliveries, 2)
    for batch in (first_batch, deliveries, deliveries):
        encodings_df = feed.extend_label_encodings(loans, batch, str(tmp_path))
    assert_matches_sql(
        encodings_df, connect_duckdb(odd_dir), build_statement("lookup_merge")
    )


def test_backdated_loan_updates_only_next_loan(spark, tmp_path):
    def make_loan(loan_id, day):
        return {
            "loan_id": loan_id,
            "issue_date": f"{day} May 2018",
            "loan_amount": float(day),
        }

    existing_df = create_table_df(
        spark, "loans", [make_loan(1, 1), make_loan(2, 9), make_loan(3, 20)]
    )
    feed_df = create_table_df(
        spark,
        "loan_feed",
        [{**make_loan(4, 5), "delivery_id": 1, "changed_at": NOON}] * 2,
    )
    columns = ("loan_id", "outcome", "prev_loan_amount_grade")
    upserted_df = refresh_history(existing_df, feed_df, str(tmp_path))
    assert collect_sorted_rows(upserted_df, *columns) == [
        (2, "updated", 5),
        (4, "inserted", 1),
    ]

    assert refresh_history(existing_df, feed_df, str(tmp_path)).count() == 0
    stored_rows = collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), ["loan_id"]).read(), *columns
    )
    assert stored_rows == [
        (1, "kept", None),
        (2, "updated", 5),
        (3, "kept", 9),
        (4, "inserted", 1),
    ]


def test_refresh_reads_only_affected_date_and_id_ranges(
    spark, tmp_path, large_table_ways
):
    def make_loan(loan_id, day):
        extra_fields = {
            "delivery_id": loan_id,
            "changed_at": NOON,
            "loan_amount": float(loan_id),
        }
        return {"loan_id": loan_id, "issue_date": f"{day} May 2018", **extra_fields}

    existing_df = create_table_df(
        spark, "loans", [make_loan(10 * n, 1 + n // 8) for n in range(160)]
    )
    refresh_history(existing_df, create_table_df(spark, "loan_feed", []), str(tmp_path))
    assert corrupt_ranges_after_first(tmp_path) > 4
    assert corrupt_ranges_after_first(tmp_path / "generation_1/ids") > 4

    upserted_df = refresh_history(
        existing_df,
        create_table_df(spark, "loan_feed", [make_loan(35, 1)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(upserted_df, "loan_id", "prev_loan_amount_grade") == [
        (35, 30),
        (40, 35),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, either_way):
    rng = random.Random(0)
    rows = [
        {
            "loan_id": loan_id,
            "delivery_id": loan_id,
            "changed_at": NOON,
            "state": rng.choice(["CA"] * 9 + ["NY", f"rare {loan_id % 7}"]),
            "grade": rng.choice([1, 1, 1, 7]),
            "issue_date": rng.choice(
                ["soon", *["1 May 2018"] * 5, f"{loan_id % 9} May 2019"]
            ),
            "loan_amount": float(loan_id),
        }
        for loan_id in rng.sample(range(500), 500)
    ]
    existing_df = create_table_df(spark, "loans", rows[:440])
    for batch in (rows[440:450], rows[445:]):
        refresh_history(
            existing_df, create_table_df(spark, "loan_feed", batch), str(tmp_path)
        )

    columns = ("loan_id", *history.LAG_COLUMNS)
    expected_df = history.add_lag_columns(
        history.with_history_grade(
            history.apply_fills(create_table_df(spark, "loans", rows), {})
        )
    )
    stored_df = KeyedTable(spark, str(tmp_path), ["loan_id"]).read()
    assert collect_sorted_rows(stored_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
