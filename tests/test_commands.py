"""Run every job through the CLI against the edge-case tables."""

import pytest

from loanloom import cli, jobs
from loanloom.datasets import movies
from loanloom.sources.parquet import table_path
from tests.support import started_ahead

# Maps each command to its input tables (keyed by CLI option) and any extra options.
COMMANDS = {
    "ingest-loans": ({"source": "loan_csv"}, ""),
    "validate-loans": ({"source": "loans"}, ""),
    "explore-loans": ({"source": "loans"}, ""),
    "build-loans": (
        {"source": "loan_csv"},
        "--loans-table built --lookup-table built_lookup",
    ),
    "loan-history": ({"source": "loans"}, ""),
    "upsert-loans": ({"source": "loans", "deliveries": "loan_feed"}, "--batches 1"),
    "extend-codes": ({"source": "loans", "deliveries": "loan_feed"}, ""),
    "refresh-history": ({"source": "loans", "deliveries": "loan_feed"}, ""),
    "measure-drift": ({"source": "loans", "deliveries": "loan_feed"}, ""),
    "stream-loans": ({"source": "loan_csv"}, ""),
    "watch-statuses": ({"source": "loans", "deliveries": "loan_feed"}, ""),
    "watch-missing": ({"deliveries": "loan_feed"}, ""),
    "clean-permits": ({"source": "permits"}, ""),
    "repair-fares": ({"source": "fares"}, "--passes 3"),
    "encode-flights": ({"source": "flights"}, ""),
    "clean-trips": ({"source": "taxi_trips"}, ""),
    "stream-trips": ({"source": "taxi_trips"}, ""),
    "load-passengers": ({"source": "passenger_csv"}, ""),
    "profile-table": ({"source": "fares"}, ""),
    "find-dependencies": ({"source": "flights"}, "--columns tailnum,carrier"),
    "parse-dates": (
        {"source": "permits"},
        "--column filed_date --date-forms slashes,iso",
    ),
    "fill-missing": (
        {"source": "flights"},
        "--median dep_delay,arr_delay --mode origin",
    ),
    "drop-sparse": ({"source": "permits"}, "--percent 9.5"),
    "repair-approx": ({"source": "loans"}, "--columns annual_inc,grade"),
    "rebalance": ({"source": "movies"}, ""),
}
CHAINED_COMMANDS = {
    *("loan-etl", "prepare-deliveries", "score-risk", "segment-loans"),
    *("import-csv", "load-csv", "report-loans", "ask-loans"),
}


def run(command_line: str) -> None:
    cli.main(command_line.split())


@pytest.fixture(scope="module")
def outputs(request, spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("commands")

    def run_command(command: str):
        tables, options = COMMANDS[command]
        inputs = [
            f"--{option} {table_path(odd_dir, name)}" for option, name in tables.items()
        ]
        run(f"{command} {' '.join(inputs)} --output {output_dir / command} {options}")
        return output_dir / command

    with started_ahead(
        request, test_a_command_writes_its_output, run_command
    ) as futures:
        yield futures


def test_all_jobs_are_covered():
    job_names = {name.replace("_", "-") for name in cli.get_public_functions(jobs)}
    assert job_names == {*COMMANDS, *CHAINED_COMMANDS}


@pytest.mark.parametrize("command", COMMANDS)
def test_a_command_writes_its_output(request, outputs, command):
    assert list(outputs[request.node.name].result().rglob("part-*"))


def test_downstream_commands_consume_etl_output(spark, odd_dir, tmp_path):
    loans_path = table_path(odd_dir, "loans")
    feed_path = table_path(odd_dir, "loan_feed")
    etl_dir = tmp_path / "etl"
    model_ready_dir = tmp_path / "etl/model_ready"
    run(f"loan-etl --source {loans_path} --output {etl_dir}")
    run(
        f"prepare-deliveries --deliveries {feed_path} --rules {etl_dir}/rules --output {tmp_path}/new"
    )
    run(
        f"import-csv --source {etl_dir}/published/rows --output {tmp_path}/imported --no-line-breaks"
    )
    run(f"score-risk --source {model_ready_dir} --output {tmp_path}/risk")
    run(
        f"segment-loans --source {model_ready_dir} --output {tmp_path}/segments --count 2"
    )
    lookup_path = f"{etl_dir}/published/lookup"
    run(
        f"load-csv --source {lookup_path} --output {tmp_path} --table again --mode replace"
    )
    run(f"report-loans --source {etl_dir}/published --output {tmp_path}/answers")
    join_sql = "SELECT original FROM model_ready JOIN model_ready_lookup ON string(state) = encoded"
    cli.main(
        [
            "ask-loans",
            "--source",
            str(model_ready_dir),
            "--sql",
            join_sql,
            "--output",
            f"{tmp_path}/own",
        ]
    )

    assert (
        spark.table("again").count()
        == spark.read.parquet(f"{model_ready_dir}/lookup").count()
    )
    assert spark.read.parquet(f"{tmp_path}/answers/largest_loans").count() == 20
    assert not spark.read.parquet(f"{tmp_path}/own").filter("original = 'CA'").isEmpty()
    expected_columns = spark.read.parquet(f"{model_ready_dir}/rows").columns
    assert spark.read.parquet(f"{tmp_path}/new").columns == [
        "delivery_id",
        *expected_columns,
    ]
    assert spark.read.parquet(f"{tmp_path}/imported").columns == expected_columns
    assert spark.read.parquet(f"{tmp_path}/risk/scores").filter("risk > 0").count() > 0
    assert spark.read.parquet(f"{tmp_path}/segments/centres").count() == 2


def test_query_command_prints_and_writes_result(spark, odd_dir, tmp_path, capsys):
    run(f"query movies_in_year --data-dir {odd_dir} --output {tmp_path}")
    assert "n_movies" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).columns == ["release_year", "n_movies"]


def test_movies_reject_nulls_in_literal_rows_and_dataframes(spark):
    rows = [("b", "d", 7.5, 2001, "c"), ("B", "d", 6.0, 1999, "c")]
    movies_df = movies.movies_from_rows(spark, rows)
    assert [row[:2] for row in movies.rank_by_title(movies_df).collect()] == [
        (1, "B"),
        (2, "b"),
    ]
    with pytest.raises(ValueError, match="director"):
        movies.movies_from_rows(spark, [("a", None, 7.5, 2001, "c")])
    with pytest.raises(ValueError, match="director"):
        movies.rank_by_title(movies_df.replace("d", None))
