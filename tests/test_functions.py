"""Tests for row-level column expressions against hand-computed values."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from loanloom.functions import lending, text
from loanloom.functions.binning import bin_ranges
from loanloom.functions.dates import DAY_FIRST, MONTH_FIRST, parse_date
from loanloom.functions.numbers import finite_or_null, percent, rounded_percent
from loanloom.functions.sql_text import literal, quoted
from loanloom.loans.history_reports import INCOME_RANGES, TOP_INCOME_RANGE
from tests.support import settings, collect_column

MARCH_FIRST = datetime.date(2015, 3, 1)


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(frame):
    padding = text.WHITE_SPACE
    df = frame(
        "x string", [f"{padding}a \tb{padding}", padding, "\N{ZERO WIDTH SPACE}a", None]
    )
    assert collect_column(df, text.strip("x")) == [
        "a \tb",
        "",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_replacements_match_whole_values_and_do_not_chain(frame):
    df = frame("x string", ["a", "b", "ab", "A", None])
    replaced = text.replace_values(col("x"), {"a": "b", "b": "c"})
    assert collect_column(df, replaced) == ["b", "c", "ab", "A", None]


def test_employment_years(frame):
    df = frame(
        "x string", ["< 1 year", "1 year", "10+ years", "unknown", "9" * 12, None]
    )
    assert collect_column(df, lending.employment_years(col("x"))) == [
        0,
        1,
        10,
        None,
        None,
        None,
    ]


def test_letter_grade_scales_differ_at_boundaries(frame):
    df = frame("x bigint", [0, 1, 5, 6, 30, 35, 36, None])
    grade = col("x")
    assert collect_column(df, lending.letter_grade(grade)) == [
        None,
        *"AABFG",
        None,
        None,
    ]
    assert collect_column(df, lending.history_letter_grade(grade)) == [
        *"AABBGG",
        *["Unknown"] * 2,
    ]


def test_unmatched_incomes_default_to_top_bin(frame):
    df = frame("x double", [50000.0, 50000.5, 50001.0, -1.0, None])
    binned = bin_ranges(col("x"), INCOME_RANGES, TOP_INCOME_RANGE)
    assert collect_column(df, binned) == [
        "0-50k",
        ">150k",
        "50k-100k",
        ">150k",
        ">150k",
    ]


def test_monthly_installment_and_affordability(frame):
    df = frame(
        "rate double, months int", [(0.12, 36), (0.0, 36), (0.12, 0), (0.12, 10**9)]
    )
    installment = lending.monthly_installment(lit(10000.0), col("rate"), col("months"))
    assert collect_column(df, installment) == [
        pytest.approx(332.143098),
        None,
        None,
        None,
    ]
    assert collect_column(df, lending.is_affordable(lit(400), installment)) == [
        True,
        *[False] * 3,
    ]


def test_remaining_balance_is_zero_after_last_installment(frame):
    principal, rate = lit(10000.0), lit(0.12)
    installment = lending.monthly_installment(principal, rate, lit(36))
    balance = lending.remaining_balance(principal, installment, rate, col("paid"))
    expected = [10000, 10100 - 332.143098, 0]
    assert collect_column(frame("paid int", [0, 1, 36]), balance) == pytest.approx(
        expected, abs=1e-5
    )


def test_parse_date_is_case_insensitive_but_requires_exact_format(frame):
    valid = ["1 March 2015", "01 MARCH 2015"]
    invalid = [
        "junk",
        " 1 March 2015",
        "1 March 2015\n",
        "1 Mar 2015",
        "29 February 2015",
        None,
    ]
    parsed = collect_column(
        frame("x string", valid + invalid), parse_date(col("x"), DAY_FIRST)
    )
    assert parsed == [MARCH_FIRST] * len(valid) + [None] * len(invalid)
    df = frame("x string", ["march 01, 2015", "March 1 2015", "March 1, 0000"])
    assert collect_column(df, parse_date(col("x"), MONTH_FIRST)) == [
        MARCH_FIRST,
        None,
        None,
    ]


def test_non_finite_values_become_null(frame):
    df = frame("x double", [1.5, math.nan, math.inf, -math.inf, None])
    assert collect_column(df, finite_or_null(col("x"))) == [1.5, None, None, None, None]


def test_percentages_round_half_to_even(frame):
    df = frame("part bigint, whole bigint", [(1, 800), (3, 800), (203, 20000), (1, 0)])
    part, whole = col("part"), col("whole")
    assert collect_column(df, percent(part, whole)) == [0.125, 0.375, 1.015, None]
    assert collect_column(df, rounded_percent(part, whole)) == [0.12, 0.38, 1.02, None]
    assert (
        collect_column(df, text.format_share_label(lit("RENT"), part, whole))[0]
        == "RENT (0.12%)"
    )


def test_annotated_numbers_avoid_scientific_notation(frame):
    annotated = text.format_annotated_number(col("x"), "100%")
    assert collect_column(frame("x double", [1e7, None]), annotated) == [
        "10000000.000000 (100%)",
        None,
    ]


def test_identifiers_and_literals_round_trip_through_sql(frame):
    values = [
        "it's \\ ${env:HOME} \n --",
        "",
        0.1 + 0.2,
        -1e-300,
        math.inf,
        -(2**63),
        True,
        None,
    ]
    values.append(datetime.datetime(2020, 3, 8, 2, 30, 0, 1))
    df = frame("x int", [7]).toDF("a.`b c")
    assert list(df.selectExpr(quoted("a.`b c"), *map(literal, values)).first()) == [
        7,
        *values,
    ]
