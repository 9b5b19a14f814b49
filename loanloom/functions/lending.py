"""Column expressions for loan calculations and letter grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from loanloom.functions.binning import bin_left_closed, bin_right_closed
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.text import extract_first_integer

# Numeric grades range from 1 (best) to 35, with five grades per letter.
GRADE_EDGES = (0, 5, 10, 15, 20, 25, 30, 35)
GRADE_LETTERS = ("A", "B", "C", "D", "E", "F", "G")


def letter_grade(grade: Column) -> Column:
    """Map a grade to its data dictionary letter: A (1-5) to G (31-35), otherwise null."""
    return bin_right_closed(grade, GRADE_EDGES, GRADE_LETTERS)


def history_letter_grade(grade: Column) -> Column:
    """Map a grade to its history table letter: A (0-4) to G (30-35), otherwise ``Unknown``."""
    return bin_left_closed(grade, GRADE_EDGES, GRADE_LETTERS, outside="Unknown")


def employment_years(emp_length: Column) -> Column:
    """Parse whole years from a string such as ``10+ years``; ``< 1 year`` maps to 0."""
    return when(emp_length == "< 1 year", 0).otherwise(
        extract_first_integer(emp_length)
    )


def monthly_installment(
    principal: Column, annual_rate: Column, term_months: Column
) -> Column:
    """Compute the fixed monthly payment of an amortizing loan; null if the rate or term is zero.

    ``annual_rate`` is a fraction, not a percentage.
    """
    monthly_rate = annual_rate / 12
    compound_factor = F.pow(monthly_rate + 1, term_months)
    return finite_or_null(
        try_divide(principal * monthly_rate * compound_factor, compound_factor - 1)
    )


def remaining_balance(
    principal: Column, installment: Column, annual_rate: Column, payments_made: Column
) -> Column:
    """Compute the balance after ``payments_made`` fixed payments. The rate must be non-zero."""
    monthly_rate = annual_rate / 12
    compound_factor = F.pow(monthly_rate + 1, payments_made)
    return principal * compound_factor - installment * try_divide(
        compound_factor - 1, monthly_rate
    )


def is_affordable(income: Column, payment: Column) -> Column:
    """Return whether the income is at least the payment, or false if either is null."""
    return coalesce(income >= payment, lit(False))
