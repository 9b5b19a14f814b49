"""Column expressions for binning numeric values into labelled ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bin ``(edges[i], edges[i + 1]]``, or null if out of range."""
    binned = when(value <= edges[0], None)
    for edge, label in zip(edges[1:], labels, strict=True):
        binned = binned.when(value <= edge, label)
    return binned


def bin_left_closed(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    outside: str | None = None,
) -> Column:
    """Return the label of the value's bin ``[edges[i], edges[i + 1])``, or ``outside`` if none.

    The last bin includes its upper edge.
    """
    binned = when(value < edges[0], outside)
    for edge, label in zip(edges[1:-1], labels[:-1], strict=True):
        binned = binned.when(value < edge, label)
    return binned.when(value <= edges[-1], labels[-1]).otherwise(outside)


def bin_ranges(
    value: Column, ranges: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the label of the first inclusive range containing the value, or ``default``."""
    matches = [
        when(value.between(low, high), label) for label, (low, high) in ranges.items()
    ]
    return coalesce(*matches, lit(default))
