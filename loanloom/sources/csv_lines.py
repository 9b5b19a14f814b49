"""Split CSV files into numbered records in parallel, including files with multiline fields.

Spark reads a multiline CSV file in one task, because a line alone does not show whether it starts
inside a quoted field. However, its ending quote state can be computed for either starting state.
Each input split evaluates both cases, and a summary with one row per split resolves which applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import broadcast_if_small
from loanloom.plans.workspace import checkpoint, materialize

# Match complete fields, then an unclosed quoted field. Quotes open only at the start of a field.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)

_SPLIT_KEYS = ["file_name", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV records as ``record_id``, ``file_name``, ``line_no`` and ``record_text``.

    ``line_no`` is the zero-based record index within a file, and ``record_id`` is the index across
    all files in name order. A line feed outside quotes ends a record, and an unclosed quoted field
    extends to the end of its file. Input without multiline fields is not shuffled.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("record_text"),
        col("value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("open_0"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("open_1"),
    )
    lines = materialize(lines, "csv_lines")
    if lines.filter("open_0").isEmpty():
        return _one_record_per_line(lines)
    return _merge_multiline_records(lines)


def _one_record_per_line(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        expr("count(*) AS n_begun"), expr("min(place) AS first")
    )
    return _assign_record_numbers(lines, splits, "place - first + 1").drop(
        "split", "place"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge physical lines into CSV records.

    Columns ending in ``_1`` assume the line or split starts inside a quoted field; those ending
    in ``_0`` assume it starts outside.
    """
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("place")
    quote_states = {
        f"inside_{n}": _starts_inside_quotes(split_window, n) for n in (0, 1)
    }
    record_counts = {
        f"begun_{n}": count_if(~col(f"inside_{n}")).over(split_window) for n in (0, 1)
    }
    lines = lines.withColumns(quote_states).withColumns(record_counts)

    splits = lines.groupBy(_SPLIT_KEYS).agg(
        *(
            expr(f"max_by(if(inside_{n}, open_1, open_0), place) AS open_{n}")
            for n in (0, 1)
        ),
        expr("array(max(begun_0), max(begun_1)) AS begun"),
    )
    resolved_splits = splits.withColumn(
        "is_inside",
        _starts_inside_quotes(Window.partitionBy("file_name").orderBy("split"), 0),
    ).selectExpr(*_SPLIT_KEYS, "is_inside", "begun[int(is_inside)] AS n_begun")

    sorted_lines = sort_array(collect_list(struct("split", "place", "record_text")))
    records = _assign_record_numbers(
        lines, resolved_splits, "if(is_inside, begun_1, begun_0)"
    ).groupBy("record_id", "file_name", "line_no")
    record_text = array_join(sorted_lines["record_text"], "\n")
    return materialize(records.agg(record_text.alias("record_text")), "records")


def _starts_inside_quotes(order: WindowSpec, initial_state: int) -> Column:
    """Return whether each line or split starts inside a quoted field.

    ``initial_state`` is 1 if the first row starts inside quotes and 0 otherwise. Each row
    preserves, toggles or resets the quote state, so the current state is the most recent reset
    value combined with the parity of the toggles since then.
    """
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    n_toggles = count_if(col("open_0") & ~col("open_1")).over(preceding)
    reset_state = when(
        col("open_0") == col("open_1"), col("open_0").cast("int") + n_toggles
    )
    return (
        coalesce(last(reset_state, True).over(preceding), lit(initial_state))
        + n_toggles
    ) % 2 == 1


def _assign_record_numbers(
    lines: DataFrame, splits: DataFrame, running_count_sql: str
) -> DataFrame:
    """Assign each line its global and per-file record index from record start counts per split."""
    file_running_total = F.sum("n_begun").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    totals = WindowSums(_SPLIT_KEYS, running={"in_all": "n_begun"}).over_summary(splits)
    totals = broadcast_if_small(
        checkpoint(totals.withColumn("in_file", file_running_total))
    )
    return lines.join(totals, _SPLIT_KEYS).selectExpr(
        f"in_all - n_begun + {running_count_sql} - 1 AS record_id",
        "file_name",
        f"in_file - n_begun + {running_count_sql} - 1 AS line_no",
        *("record_text", "split", "place"),
    )
