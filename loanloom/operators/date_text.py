"""Parsing of mixed-format date strings."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from loanloom.functions.dates import DATE_FORMATS, get_date_formats, parse_date
from loanloom.functions.sql_text import quoted
from loanloom.functions.text import strip
from loanloom.operators.columns import ReportedTable
from loanloom.operators.frequencies import count_rows


def normalize_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = tuple(DATE_FORMATS),
    null_words: Collection[str] = (),
) -> ReportedTable:
    """Parse a string column as dates, adding the raw ``<column>_text`` and ``<column>_outcome``.

    Values are trimmed first. The outcome is ``missing`` for nulls, empty strings and
    ``null_words``. Otherwise it is the first of ``formats`` that yields a valid date, or
    ``unreadable`` if none does. The report contains the row count per outcome.
    """
    raw = col(quoted(column))
    trimmed = strip(quoted(column))
    parse_attempts = [
        when(date.isNotNull(), struct(lit(name).alias("outcome"), date.alias("date")))
        for name, date in zip(
            formats, (parse_date(trimmed, fmt) for fmt in get_date_formats(formats))
        )
    ]
    null_date_template = "struct('{}' AS outcome, date(NULL) AS date)"
    is_missing = trimmed.isNull() | trimmed.isin("", *null_words)
    missing = when(is_missing, expr(null_date_template.format("missing")))
    parse_expr = coalesce(
        missing, *parse_attempts, expr(null_date_template.format("unreadable"))
    )

    outcome_column = f"{column}_outcome"
    parsed_df = df.withColumns({f"{column}_text": raw, outcome_column: parse_expr})
    result = col(quoted(outcome_column))
    typed_df = parsed_df.withColumns(
        {column: result["date"], outcome_column: result["outcome"]}
    )
    return ReportedTable(typed_df, count_rows(typed_df, result.alias("outcome")))
