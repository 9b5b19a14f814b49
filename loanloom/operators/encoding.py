"""Label encoding and one-hot encoding of categorical columns."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import with_sql_columns
from loanloom.operators.frequencies import value_counts
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import WindowSums
from loanloom.plans.workspace import checkpoint

# Columns up to this cardinality are encoded with a map literal; the rest use a lookup join.
MAX_INLINE_VALUES = 128

_FLAG_COLUMN = "flag_column"
_FLAG_VALUE = "flag_value"


@dataclass(frozen=True)
class Codebook:
    """Consecutive 0-based codes for the non-null values of columns of any cardinality.

    ``table`` has ``column_name``, ``original``, ``code``, the value's row count (``n_rows``), and
    the column's distinct count (``n_values``) and non-null count (``n_filled``).
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by_frequency: bool = False
    ) -> Codebook:
        """Assign codes in code point order, or by descending frequency, in a single scan."""
        sums = WindowSums(
            order=[-col("n_rows"), "value"] if by_frequency else ["value"],
            partition=["column_name"],
            running={"place": lit(1)},
            overall={"n_values": lit(1), "n_filled": "n_rows"},
        )
        codes_df = sums.over_summary(value_counts(df, columns)).selectExpr(
            *("column_name", "value AS original", "place - 1 AS code"),
            *("n_rows", "n_values", "n_filled"),
        )
        return cls(checkpoint(codes_df))

    def entries(self, *columns: str) -> DataFrame:
        """Return the codebook entries for the given columns."""
        return self.table.filter(f"column_name IN ({', '.join(map(literal, columns))})")

    def sizes(self) -> dict[str, int]:
        """Return the cardinality of each column that has non-null values."""
        return {row.column_name: row.n_values for row in self._outline}

    def n_filled(self, column: str) -> int:
        """Return the column's non-null row count."""
        return next(
            (row.n_filled for row in self._outline if row.column_name == column), 0
        )

    def flag_values(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Return all distinct values of each column, sorted, for one-hot encoding."""
        all_inline = all(
            self.sizes().get(name, 0) <= MAX_INLINE_VALUES for name in columns
        )
        rows = self._outline if all_inline else self.entries(*columns).collect()
        return {
            name: sorted(r.original for r in rows if r.column_name == name)
            for name in columns
        }

    def common_values(self, column: str, n_rows: int, min_pct: float) -> list[str]:
        """Return values in at least ``min_pct`` percent of ``n_rows`` (at most ``100 / min_pct``)."""
        rows = [row for row in self._outline if row.column_name == column]
        if self.sizes().get(column, 0) > MAX_INLINE_VALUES:
            rows = (
                self.entries(column)
                .filter(col("n_rows") * 100 >= n_rows * min_pct)
                .collect()
            )
        return sorted(
            row.original for row in rows if row.n_rows * 100 >= n_rows * min_pct
        )

    def encode(
        self, df: DataFrame, targets: Mapping[str, str], kind: str = "int"
    ) -> DataFrame:
        """Encode each source column into its target column. Null and unseen values map to null."""
        inline_maps = defaultdict(list)
        for row in self._outline:
            if row.column_name in targets and row.n_values <= MAX_INLINE_VALUES:
                inline_maps[row.column_name].append(
                    f"{literal(row.original)}, {row.code}"
                )
        join_columns = [
            name for name in self.sizes() if name in targets and name not in inline_maps
        ]

        code_exprs = dict.fromkeys(targets, "NULL")
        for name, pairs in inline_maps.items():
            code_exprs[name] = (
                f"try_element_at(map({', '.join(pairs)}), string({quoted(name)}))"
            )
        for index, name in enumerate(join_columns):
            code_exprs[name] = f"_code_{index}"
            lookup_df = self.entries(name).selectExpr(
                "original AS _text", f"code AS {code_exprs[name]}"
            )
            keyed_df = with_sql_columns(df, {"_text": f"string({quoted(name)})"})
            df = join_lookup(keyed_df, lookup_df, ["_text"]).drop("_text")

        cast_exprs = {
            targets[name]: f"CAST({code} AS {kind})"
            for name, code in code_exprs.items()
        }
        return with_sql_columns(df, cast_exprs).drop(
            *(code_exprs[name] for name in join_columns)
        )

    @cached_property
    def _outline(self) -> list[Row]:
        """Collect all entries for low-cardinality columns and the first entry for each of the rest."""
        return self.table.filter(
            f"n_values <= {MAX_INLINE_VALUES} OR code = 0"
        ).collect()


def merge_rare_categories(
    df: DataFrame, column: str, common: Sequence[str], other_label: str
) -> DataFrame:
    """Replace every non-null value that is not in ``common`` with ``other_label``."""
    value = quoted(column)
    allowed = ", ".join(map(literal, [*common, other_label]))
    return with_sql_columns(
        df, {column: f"if({value} NOT IN ({allowed}), {literal(other_label)}, {value})"}
    )


def one_hot_encode(df: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each column with one 0/1 flag per category; unlisted values and nulls are all zeros.

    Flags get snake_case names, such as ``loan_status_late_16_30_days``, with a numeric suffix on
    collision. Each stores its source column and exact value in column metadata, which is saved
    with the table; ``any_flag_set`` and ``collapse_flags`` rely on that metadata, not the name.
    """
    used_names = {name.lower() for name in df.columns}
    vectors, flags = {}, []
    for column, values in categories.items():
        # ``transform`` breaks whole-stage codegen here. Fused with upstream operators, dozens of
        # flags exceed the JVM's JIT method size limit and make the stage several times slower.
        values_sql = ", ".join(map(literal, values))
        string_sql = f"string({quoted(column)})"
        vectors[column] = (
            f"transform(array({values_sql}), _each -> int(_each <=> {string_sql}))"
        )
        for index, value in enumerate(values):
            name = _make_unique_name(f"{column} {value}", used_names)
            used_names.add(name)
            metadata = {_FLAG_COLUMN: column, _FLAG_VALUE: value}
            flags.append(
                expr(f"get({quoted(column)}, {index})").alias(name, metadata=metadata)
            )
    return with_sql_columns(df, vectors).select("*", *flags).drop(*categories)


def _make_unique_name(text: str, used_names: set[str]) -> str:
    base_name = "_".join(re.findall("[a-z0-9]+", text.lower())) or "flag"
    name, suffix = base_name, 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def flag_columns(df: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each one-hot flag name to its source column and value."""
    return {
        field.name: (field.metadata[_FLAG_COLUMN], field.metadata[_FLAG_VALUE])
        for field in df.schema
        if _FLAG_COLUMN in field.metadata
    }


def any_flag_set(df: DataFrame, column: str, *values: str) -> Column:
    """Return 1 if the flag for any of ``values`` is set, else 0. Values with no flag count as 0."""
    flags = flag_columns(df)
    requested = {(column, value) for value in values}
    if not flags and any(name.startswith(f"{column}_") for name in df.columns):
        raise ValueError(
            f"the flags of {column} have lost the metadata that says what they mean"
        )
    names = [quoted(name) for name, source in flags.items() if source in requested]
    return expr(" + ".join(names) or "0")


def hot_flags(columns: Sequence[str]) -> Column:
    """Build the ``collapse_flags`` string directly from ``columns``, without one-hot encoding."""
    return concat_ws("|", *(concat(lit(f"{name}="), quoted(name)) for name in columns))


def collapse_flags(df: DataFrame, after: str | None = None) -> DataFrame:
    """Replace all flags with ``hot_flags``, a text such as ``purpose=other|loan_type=joint``.

    The result's columns do not depend on which values occur in the data. The text comes last,
    or directly ``after`` a named column.
    """
    flags = flag_columns(df)
    labels = [
        f"if({quoted(name)} = 1, {literal(f'{column}={value}')}, NULL)"
        for name, (column, value) in flags.items()
    ]
    other_columns = [quoted(name) for name in df.columns if name not in flags]
    index = other_columns.index(quoted(after)) + 1 if after else len(other_columns)
    collapsed_sql = f"concat_ws('|', {', '.join(labels or ['NULL'])}) AS hot_flags"
    return df.selectExpr(*other_columns[:index], collapsed_sql, *other_columns[index:])
