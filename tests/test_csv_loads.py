"""Tests for splitting CSV files into records and loading them. Malformed records are synthetic."""

import json
import random

import pytest

from loanloom.loans import etl
from loanloom.loans.ingest import (
    CSV_HEADER,
    CSV_SCHEMA,
    Dialect,
    ingest_loan_files,
    read_loans,
)
from loanloom.plans.workspace import unique_name
from loanloom.queries.sql import build_statement
from loanloom.sources.csv_lines import read_records
from loanloom.sources.csv_tables import load_csv_table
from loanloom.sources.warehouse import CatalogWarehouse
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

HEADER = ",".join(CSV_HEADER)


def use_small_splits(spark, split_bytes):
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    return settings(spark, conf)


def split_records_by_char(text):
    records, state = [""], "start"
    for character in text.removesuffix("\n"):
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
        elif character == '"' and state != "bare":
            state = "quoted"
        else:
            state = "start" if character in ",\n" else "bare"
        if character == "\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += character
    return records


def make_loan_record(**fields):
    return ",".join(fields.get(name, "") for name in CSV_SCHEMA.names)


def test_read_records_handles_records_spanning_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    file_contents = ["".join(rng.choices('""\n\n,,a\r', k=400)) for _ in range(6)]
    file_contents += ['a\n"' + "inside\n" * 60 + '",b\nc\n', 'a\n"never closed\nb\n']
    for i, text in enumerate(file_contents):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with use_small_splits(spark, 97):
        actual = collect_sorted_rows(
            read_records(spark, str(tmp_path)), "record_id", "line_no", "record_text"
        )
    expected = [
        record
        for text in file_contents
        for record in enumerate(split_records_by_char(text))
    ]
    assert actual == [(record_id, *record) for record_id, record in enumerate(expected)]


def test_single_line_records_are_read_in_parallel_without_shuffle(spark, tmp_path):
    lines = [f'{i},"a,b",5" tall\r' for i in range(300)]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).encode())
    with use_small_splits(spark, 1000):
        records_df = read_records(spark, f"{tmp_path}/in.csv")
    assert len(records_df.inputFiles()) > 4
    assert "Exchange" not in get_query_plan(records_df).replace("BroadcastExchange", "")
    assert collect_sorted_rows(records_df, "line_no", "record_text") == list(
        enumerate(lines)
    )


def test_loan_file_ingest_matches_record_level_validation(spark, sample_dir, tmp_path):
    conn = connect_duckdb(sample_dir)
    source_path = tmp_path / "loans.csv"
    relation = conn.sql(
        "SELECT record_text FROM loan_csv WHERE line_no <> 0 ORDER BY record_id"
    )
    records = [text for (text,) in relation.fetchall()]
    source_path.write_bytes(
        "".join(f"{text}\n" for text in [HEADER, *records]).encode()
    )

    warehouse = CatalogWarehouse(spark)
    table_names = (unique_name("loans"), unique_name("lookup"))
    etl.build_if_missing(
        spark, str(source_path), f"{tmp_path}/out", warehouse, *table_names
    )
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/ingest/{name}")
        for name in ("accepted", "rejected")
    )
    accepted_sql = (
        f"SELECT * EXCLUDE (record_id) FROM ({build_statement('loan_csv_ingest')})"
    )
    rejected_sql = f"SELECT reason, bad_column, record_text FROM ({build_statement('loan_csv_rejects')})"
    assert_matches_sql(accepted_df.drop("record_id"), conn, accepted_sql)
    assert_matches_sql(
        rejected_df.select("reason", "bad_column", "record_text"), conn, rejected_sql
    )
    assert all(
        records[row.line_no - 1] == row.record_text for row in rejected_df.collect()
    )
    assert json.loads((tmp_path / "out/ingest/counts.json").read_text()) == {
        "n_read": len(records),
        "n_loaded": warehouse.read(table_names[0]).count(),
        "n_quarantined": rejected_df.count(),
    }


def test_invalid_header_quarantines_entire_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{make_loan_record(loan_id='1')}\n")
    (tmp_path / "wrong.csv").write_text(
        f"{HEADER.lower()}\n{make_loan_record(loan_id='2')}\nshort\n"
    )
    result = ingest_loan_files(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert collect_sorted_rows(result.accepted, "loan_id") == [(1,)]
    assert collect_sorted_rows(result.rejected, "line_no", "reason") == [
        (1, "header"),
        (2, "header"),
    ]
    with pytest.raises(ValueError, match="expected header"):
        read_loans(spark, f"{tmp_path}/wrong.csv")


def test_dialect_supports_custom_date_formats_and_null_values(spark, tmp_path):
    records = [
        make_loan_record(
            loan_id="1", issue_date="2015-03-07", int_rate="?", state="NA"
        ),
        make_loan_record(loan_id="2", issue_date="8 March 2015"),
        make_loan_record(loan_id="?"),
    ]
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *records]))
    loans_df = read_loans(spark, f"{tmp_path}/in.csv", Dialect(["iso"], ["?"]))
    assert collect_sorted_rows(
        loans_df, "loan_id", "issue_date", "int_rate", "state"
    ) == [
        (1, "07 March 2015", None, "NA"),
        (2, "8 March 2015", None, None),
    ]


def test_load_csv_table_creates_missing_table_and_overwrites_only_on_replace(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text("A b,C\n1,true\n1,true\n")
    (tmp_path / "two.csv").write_text('X,Y\n2.5,"two\nlines"\nbro"ken,1\n3\n')
    warehouse = CatalogWarehouse(spark, f"{tmp_path}/warehouse")
    table_name = unique_name("t")

    def load(file_pattern, replace=False):
        return load_csv_table(
            spark, f"{tmp_path}/{file_pattern}", warehouse, table_name, replace
        )

    assert (load("one.csv"), load("two.csv")) == (("created", 2), ("kept", 0))
    assert (
        collect_sorted_rows(warehouse.read(table_name), "a_b", "c") == [(1, True)] * 2
    )
    assert load("two.csv", replace=True) == ("replaced", 3)
    with pytest.raises(ValueError, match="different"):
        load("*.csv", replace=True)
    assert warehouse.read(table_name).columns == ["row_index", "x", "y"]
    loaded_rows = collect_sorted_rows(warehouse.read(table_name))
    assert loaded_rows == [(0, 2.5, "two\nlines"), (1, None, None), (2, 3.0, None)]
