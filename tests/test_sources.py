"""Test CSV, Parquet, warehouse and keyed table sources. The malformed records are synthetic."""

import csv
import datetime
import logging
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from loanloom.loans.ingest import CSV_HEADER, ingest_loans
from loanloom.plans.workspace import unique_name
from loanloom.sources import csv_files, csv_records, parquet
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
    create_table_df,
)

CSV_EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        " padded\t",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "#note",
        "n/a",
    ],
    *["two\nlines", "two\r\nlines", "lone\rreturn", "end\r", "\n", "é😀", "x" * 50_000],
    *['a\0"', "\0"],
]


def create_records_df(spark, *records, file_name="f.csv"):
    """Create a DataFrame of raw CSV records from one file. The first record is the header."""
    rows = [
        {
            "record_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "record_text": text,
        }
        for line_no, text in enumerate(records)
    ]
    return create_table_df(spark, "loan_csv", rows)


def test_csv_round_trip_preserves_schema_and_values(spark, frame, tmp_path):
    timestamp = datetime.datetime(2015, 7, 1, 2, 3, 4, 567891)
    numbers = [0.1 + 0.2, 1e-300, math.nan, -math.inf, None]
    rows = [
        (text, numbers[i % 5], timestamp, timestamp.date(), text)
        for i, text in enumerate(CSV_EDGE_CASE_STRINGS)
    ]
    df = frame("`a.b` string, x double, at timestamp_ntz, day date, last string", rows)
    csv_files.save_csv(df, str(tmp_path))
    saved_df = csv_files.read_saved_csv(spark, str(tmp_path))
    assert saved_df.dtypes == df.dtypes
    assert_same_rows(saved_df.collect(), rows)


def test_saved_csv_is_readable_by_standard_parser(frame, tmp_path):
    df = frame("n int, text string", list(enumerate(CSV_EDGE_CASE_STRINGS))).coalesce(1)
    csv_files.save_csv(df, str(tmp_path))
    with next(tmp_path.glob("part-*")).open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in CSV_EDGE_CASE_STRINGS
        ]


def test_saved_csv_without_line_breaks_is_splittable(spark, frame, tmp_path):
    texts = [
        text for text in CSV_EDGE_CASE_STRINGS if not {"\r", "\n"} & set(text or "")
    ]
    rows = list(enumerate(texts)) + [(None, None)]
    csv_files.save_csv(frame("n int, text string", rows).coalesce(1), str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        saved_df = csv_files.read_saved_csv(spark, str(tmp_path))
        assert saved_df.rdd.getNumPartitions() > 4
        assert_same_rows(saved_df.collect(), rows)


def test_variable_substitution_is_not_applied_to_headers(spark, tmp_path):
    name = "${system:java.specification.version}"
    (tmp_path / "in.csv").write_text(f"{name},a`b\n1,x\n")
    inferred = csv_records.infer_table(create_records_df(spark, f"{name},a`b", "1,x"))
    assert collect_sorted_rows(inferred.report, "raw_name", "column_name")[0] == (
        name,
        name,
    )
    for df in (inferred.rows, csv_files.read_csv(spark, str(tmp_path))):
        assert df.first().asDict() == {name: 1, "a`b": "x"}


def test_saved_csv_with_missing_part_file_is_incomplete(spark, frame, tmp_path):
    csv_files.save_csv(frame("n int", range(20)).repartition(2), str(tmp_path), "build")
    assert csv_files.saved_build_id(spark, str(tmp_path)) == "build"
    next(tmp_path.glob("part-*")).unlink()
    assert csv_files.saved_build_id(spark, str(tmp_path)) is None
    with pytest.raises(FileNotFoundError):
        csv_files.read_saved_csv(spark, str(tmp_path))


def test_reads_external_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b'Row Id,No.,Note,Ok\r\n1,2," a,\n""b""",TRUE\r\n2,2.5,n/a,\r\n')
    inferred_df = csv_files.read_csv(spark, str(path))
    assert inferred_df.columns == ["row_id", "no.", "note", "ok"]
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert collect_sorted_rows(inferred_df) == [
        (1, 2.0, ' a,\n"b"', True),
        (2, 2.5, None, None),
    ]
    schema = StructType.fromDDL(
        "`Row Id` string, `No.` bigint, Note string, Ok boolean"
    )
    typed_df = csv_files.read_csv(spark, str(path), schema)
    assert collect_sorted_rows(typed_df, "Row Id", "`No.`") == [("1", 2), ("2", None)]
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(path), StructType(schema.fields[::-1])).collect()


def test_read_csv_tolerates_malformed_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(',Note\n0,5" tall\n\n1\n2,-,surplus\n')
    df = csv_files.read_csv(spark, str(tmp_path), null_words=["-"])
    assert collect_sorted_rows(df, "_c0", "note") == [
        (0, '5" tall'),
        (1, None),
        (2, None),
    ]


def test_read_csv_parses_scientific_notation(spark, tmp_path):
    (tmp_path / "in.csv").write_text("x\n1.0E7\n-2e-3\n.5\ninf\n")
    df = csv_files.read_csv(spark, str(tmp_path), line_breaks=False)
    assert collect_sorted_rows(df) == [(-0.002,), (0.5,), (1e7,), (math.inf,)]


def test_records_are_accepted_or_rejected_with_first_validation_error(spark):
    schema = StructType.fromDDL("note string, id bigint, x double")
    long_text = 'a""b,' * 20_000
    valid_records = [f'"{long_text}",1,"2.5"\r', '"NA",-007,']
    invalid_records = [
        "a,1",
        "a,1,2,3",
        'a"b,1,2',
        '"a,1,2',
        "",
        "a,,x",
        'a,"null",1',
        "a,1.0,x",
        "a,1,1e3",
    ]
    records_df = create_records_df(spark, "header", *valid_records, *invalid_records)
    accepted_df = csv_records.accepted_records(records_df, schema, "id")
    assert collect_sorted_rows(accepted_df, "id", "note", "x") == [
        (-7, None, None),
        (1, 'a"b,' * 20_000, 2.5),
    ]
    rejected_rows = sorted(
        csv_records.rejected_records(records_df, schema, "id").collect()
    )
    assert [(row.reason, row.bad_column) for row in rejected_rows] == [
        *[("shape", None)] * 5,
        *[("missing_key", None)] * 2,
        ("bad_value", "id"),
        ("bad_value", "x"),
    ]
    assert [row.record_text for row in rejected_rows] == invalid_records


def test_single_nonconforming_value_widens_inferred_type(spark):
    records_df = create_records_df(
        spark, "A b,NA,C,D,E", "1,1,1,true,", '2,2.5,x,"FALSE"', '3,"broken'
    )
    df = csv_records.infer_table(records_df).rows
    assert (
        df.schema.simpleString()
        == "struct<a_b:bigint,na:double,c:string,d:boolean,e:string>"
    )
    assert collect_sorted_rows(df) == [
        (None,) * 5,
        (1, 1.0, "1", True, None),
        (2, 2.5, "x", False, None),
    ]


@pytest.mark.parametrize(
    ("header", "problem"), [("Loan Id,loan_id", "collide"), ('"a', "quoting")]
)
def test_schema_inference_rejects_invalid_header(spark, header, problem):
    with pytest.raises(ValueError, match=problem):
        csv_records.infer_table(create_records_df(spark, header, "1,2"))


def test_ingest_reports_invalid_and_missing_headers_and_overwrites_outputs(
    spark, tmp_path, caplog
):
    header = ",".join(CSV_HEADER)
    loan_record = "," * 11 + "5" + "," * 12
    records_df = (
        create_records_df(spark, f"{header}\r", loan_record, file_name="good")
        .union(create_records_df(spark, header.lower(), "short", file_name="wrong"))
        .union(
            create_records_df(spark, header, loan_record, file_name="none").filter(
                "line_no > 0"
            )
        )
    )
    with caplog.at_level(logging.WARNING, "loanloom"):
        ingest_loans(records_df, str(tmp_path))
        result = ingest_loans(records_df, str(tmp_path))
    assert collect_sorted_rows(result.files) == [
        ("good", 1, True),
        ("none", 1, False),
        ("wrong", 1, False),
    ]
    assert (result.accepted.count(), result.rejected.count()) == (2, 1)
    assert "2 files lack the expected header" in caplog.text


@pytest.mark.parametrize(
    "save", [parquet.save_parquet, csv_files.save_csv, parquet.rebalance]
)
@pytest.mark.parametrize("target", ["my data/table", "my data/./table/", "my data"])
def test_save_does_not_overwrite_source(frame, tmp_path, save, target):
    source_df = parquet.save_parquet(frame("n int", [1]), f"{tmp_path}/my data/table")
    with pytest.raises(ValueError, match="holds the source"):
        save(source_df.filter("n > 0"), f"{tmp_path}/{target}")
    assert collect_sorted_rows(source_df) == [(1,)]


@pytest.mark.parametrize("target", ["", "/notes.txt"])
def test_save_does_not_overwrite_unrelated_files(frame, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="other than an earlier output"):
        parquet.save_parquet(frame("n int", [1]), f"{tmp_path}{target}")
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_save_without_replace_fails_if_output_exists(frame, tmp_path):
    parquet.save_parquet(frame("n int", [1]), f"{tmp_path}/t")
    with pytest.raises(AnalysisException, match="already exists"):
        parquet.save_parquet(frame("n int", [2]), f"{tmp_path}/t", replace=False)


def test_schema_validation_reports_all_errors(spark, frame, tmp_path):
    parquet.save_parquet(frame("a string, c int", [("1", 1)]), str(tmp_path))
    with pytest.raises(
        ValueError, match="a should be int but is string; b .* is absent"
    ):
        parquet.read_validated(spark, str(tmp_path), StructType.fromDDL("a int, b int"))


def test_rebalance_distributes_duplicate_rows_evenly(spark, frame, tmp_path):
    df = frame("n int", [1] * 700 + list(range(300))).repartition("n")
    row_counts = collect_sorted_rows(parquet.rebalance(df, str(tmp_path), n_files=5))
    assert [file_no for file_no, _ in row_counts] == [0, 1, 2, 3, 4]
    assert all(abs(n_rows - 200) <= 8 for _, n_rows in row_counts)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)


def test_rebalance_into_few_files_avoids_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    df = spark.range(0, 9000, numPartitions=7).selectExpr(
        "id", "md5(string(id)) AS `a.b`"
    )
    parquet.rebalance(df, str(tmp_path), n_files=3)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("most_from_pieces", [2, 3])
def test_rebalance_merges_small_partitions_evenly(
    spark, tmp_path, monkeypatch, most_from_pieces
):
    monkeypatch.setattr(parquet, "MOST_FILES_FROM_PIECES", most_from_pieces)
    df = spark.range(0, 120, numPartitions=30)
    row_counts = dict(parquet.rebalance(df, str(tmp_path), n_files=3).collect())
    assert sorted(row_counts) == [0, 1, 2] and sum(row_counts.values()) == 120
    assert all(abs(n_rows - 40) <= 8 for n_rows in row_counts.values())


@pytest.mark.parametrize("piece_rows", [3, 40, 1000])
def test_rebalanced_files_differ_by_at_most_one_row(
    spark, tmp_path, monkeypatch, piece_rows
):
    monkeypatch.setattr(parquet, "PIECE_ROWS", piece_rows)
    # Skewed input: one large partition, then a single row in every fourth partition.
    ids_df = spark.range(0, 3400, numPartitions=17).filter("id < 157 OR id % 800 = 0")
    df = ids_df.selectExpr(
        "nullif(id % 90, 0) AS row_index", "map(id % 2, 'x') AS file_name"
    )
    row_counts = dict(parquet.rebalance(df, str(tmp_path), n_files=4).collect())
    assert sorted(row_counts) == [0, 1, 2, 3] and sorted(row_counts.values()) == [
        40,
        40,
        40,
        41,
    ]
    saved_df = spark.read.parquet(str(tmp_path))
    assert sorted(map(repr, saved_df.collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize("n_rows", [0, 2])
def test_rebalance_with_fewer_rows_than_files(spark, frame, tmp_path, n_rows):
    df = frame("n int", range(n_rows))
    row_counts = collect_sorted_rows(parquet.rebalance(df, str(tmp_path), n_files=4))
    assert sum(row_count for _, row_count in row_counts) == n_rows
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)


@pytest.fixture
def in_process_database(spark):
    """Return a JDBC warehouse backed by Derby, which ships with Spark and runs inside its JVM."""
    url = f"jdbc:derby:memory:{unique_name('test')};create=true"
    return JdbcWarehouse(spark, url, connections=3)


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogWarehouse(spark, str(tmp_path))


@pytest.mark.parametrize("kind", ["catalog", "in_process_database"])
def test_load_if_absent_preserves_table_and_replace_overwrites_it(request, frame, kind):
    warehouse = request.getfixturevalue(kind)
    table_name = unique_name("t")
    warehouse.load_if_absent(table_name, frame("a int", [1, 2]))
    warehouse.load_if_absent(table_name, frame("a int", [3]))
    assert collect_sorted_rows(warehouse.read(table_name)) == [(1,), (2,)]
    warehouse.replace(table_name, frame("b string, c double", [(" x", None)]))
    assert [row.asDict() for row in warehouse.read(table_name).collect()] == [
        {"b": " x", "c": None}
    ]


@pytest.mark.parametrize("kind", ["catalog", "in_process_database"])
def test_load_if_absent_reloads_after_partial_failure(request, spark, kind):
    warehouse = request.getfixturevalue(kind)
    table_name = unique_name("t")
    df = spark.range(0, 9, numPartitions=3)
    with pytest.raises(Exception, match="cut off"):
        warehouse.load_if_absent(
            table_name, df.filter("id < 8 OR isnull(raise_error('cut off'))")
        )
    warehouse.load_if_absent(table_name, df)
    assert collect_sorted_rows(warehouse.read(table_name)) == collect_sorted_rows(df)


def test_load_if_absent_reuses_files_when_catalog_entry_is_missing(
    spark, frame, catalog
):
    table_name = unique_name("t")
    catalog.load_if_absent(table_name, frame("a int", [1]))
    spark.sql(f"INSERT INTO {table_name} VALUES (2)")
    files = sorted(catalog.read(table_name).inputFiles())
    spark.sql(f"DROP TABLE {table_name}")

    catalog.load_if_absent(table_name, frame("a int", [3]))
    assert collect_sorted_rows(spark.table(table_name)) == [(1,), (2,)]
    assert sorted(catalog.read(table_name).inputFiles()) == files


def test_jdbc_table_is_read_in_parallel(frame, in_process_database):
    df = frame("id int", [None, *range(30)])
    in_process_database.replace("numbers", df)
    loaded_df = in_process_database.read("numbers", split_by="id")
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)
    assert loaded_df.select(spark_partition_id()).distinct().count() == 3


def test_keyed_table_returns_latest_record_per_key(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    schema = "x string, id int"
    table.create(frame(schema, [("old", 1), ("old", 2)]))
    snapshot_df = table.read()
    table.upsert(frame(schema, [("new", 2), ("new", 3)]))
    table.upsert(frame(schema, [(None, 3)]))
    assert collect_sorted_rows(table.read(keys=frame("id int", [1, 3, 9]))) == [
        (None, 3),
        ("old", 1),
    ]

    table.compact(from_batches=2)
    assert table.changes() is None
    table.upsert(frame(schema, [("newer", 1)]))
    assert collect_sorted_rows(table.read()) == [(None, 3), ("new", 2), ("newer", 1)]
    assert collect_sorted_rows(snapshot_df) == [("old", 1), ("old", 2)]


def test_key_lookup_prunes_files(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(
        spark.range(20_000).selectExpr("id * 7919 % 20000 AS id", "'old' AS x")
    )
    assert len(table.read().inputFiles()) == 8
    matched_df = table.read(keys=frame("id long", [19_999, 25_000]))
    assert len(matched_df.inputFiles()) == 1 and collect_sorted_rows(matched_df) == [
        (19_999, "old")
    ]
    assert "GreaterThanOrEqual(id,19999)" in get_query_plan(matched_df, "formatted")
    assert table.read(keys=frame("id long", [])).isEmpty()


def test_uncommitted_batch_is_not_visible(spark, frame, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(frame("id int", [1]))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_commit", lambda *_: None)
        table.upsert(frame("id int", [2]))
    assert collect_sorted_rows(table.read()) == [(1,)]
    table.upsert(frame("id int", [3]))
    assert collect_sorted_rows(table.read()) == [(1,), (3,)]
    with pytest.raises(FileExistsError):
        table.create(frame("id int", [4]))
