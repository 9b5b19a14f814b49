"""Strict date parsing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofmonth, month, try_to_date, when, year


class DateFormat(NamedTuple):
    """A Spark datetime pattern and the regex a string must match before it is parsed."""

    pattern: str
    shape: str


DAY_FIRST = DateFormat("d MMMM yyyy", r"[0-9]{1,2} [A-Za-z]+ (?!0000)[0-9]{4}")
MONTH_FIRST = DateFormat("MMMM d, yyyy", r"[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}")

DATE_FORMATS = {
    "iso": DateFormat("yyyy-M-d", r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    "day_month": DAY_FIRST,
    "month_day": MONTH_FIRST,
    "slashes": DateFormat("M/d/yyyy", r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"),
}


def get_date_formats(names: Sequence[str]) -> list[DateFormat]:
    """Look up date formats by name, raising ValueError for an unknown name."""
    if unknown := [name for name in names if name not in DATE_FORMATS]:
        raise ValueError(
            f"unknown date forms {unknown}; there are {', '.join(DATE_FORMATS)}"
        )
    return [DATE_FORMATS[name] for name in names]


def parse_date(text: Column, *formats: DateFormat) -> Column:
    """Parse ``text`` as a date using the first matching format, ignoring case.

    Returns null for invalid dates and for strings with leading or trailing whitespace.
    """
    return coalesce(
        *(
            when(text.rlike(rf"^{regex}\z"), try_to_date(text, pattern))
            for pattern, regex in formats
        )
    )


def date_parts(date: Column | str, prefix: str) -> dict[str, Column]:
    """Return date parts keyed by ``<prefix>_day``, ``<prefix>_month`` and ``<prefix>_year``."""
    return {
        f"{prefix}_day": dayofmonth(date),
        f"{prefix}_month": month(date),
        f"{prefix}_year": year(date),
    }
