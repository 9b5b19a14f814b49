"""Numeric encoding of the categorical columns in flight data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.operators.encoding import Codebook, one_hot_encode

# Cardinality is too high for one-hot encoding; for tail numbers it also grows with the table.
LABEL_ENCODED_COLUMNS = ("tailnum", "dest", "carrier")


def encode_flights(
    flights: DataFrame, origins: Sequence[str] | None = None
) -> DataFrame:
    """One-hot encode the given origins (default: all) and label-encode the other categoricals.

    Label codes are assigned in sorted order, with null last.
    """
    codebook = Codebook.fit(
        flights,
        LABEL_ENCODED_COLUMNS if origins else [*LABEL_ENCODED_COLUMNS, "origin"],
    )
    encoded_df = codebook.encode(
        flights, {name: name for name in LABEL_ENCODED_COLUMNS}, kind="bigint"
    )
    cardinalities = codebook.sizes()
    filled_df = encoded_df.fillna(
        {name: cardinalities.get(name, 0) for name in LABEL_ENCODED_COLUMNS}
    )
    return one_hot_encode(
        filled_df, {"origin": origins} if origins else codebook.flag_values(["origin"])
    )
