"""Diagnose missingness mechanisms and find the best predictor column for imputation.

Every other column is evaluated as a factor in each way its type supports: by distinct value
(regardless of cardinality), by magnitude bucket and by month. One scan aggregates each factor's
levels, followed by an ANOVA on those aggregates, adjusted for the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    isnotnull,
    lit,
    ln,
    signum,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loanloom.functions.dates import DATE_FORMATS, parse_date
from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.columns import (
    columns_of_type,
    nullify_non_finite,
    numeric_columns,
)
from loanloom.operators.missing import count_missing
from loanloom.plans.sizing import MAX_BROADCAST_BYTES, ConfigThreshold, local_frame

# Values with fewer rows, such as identifiers, carry no signal and are pooled into one level.
MIN_LEVEL_ROWS = 5
LEVELS_PER_MAGNITUDE = 4

MAJORITY_THRESHOLD = 0.8
NEAR_TOTAL_THRESHOLD = 0.95

# To qualify, a factor must explain at least this share of the variance and lie this many standard
# deviations above the chance baseline.
MIN_EXPLAINED_SHARE = 0.01
MIN_Z_SCORE = 6
# Duplicate rows inflate the chance baseline, up to this multiple if every row occurs twice.
CHANCE_MARGIN = 2

# Above this row count, an extra scan to identify rare values up front is worth the cost.
MAX_SINGLE_SCAN_ROWS = ConfigThreshold("spark.loanloom.oneScanRows", 100_000)

_POOLED_LEVEL = 0
# Broadcast size of one 64-bit bitmap word, including its index and overhead.
_BYTES_PER_WORD = 64

_DIAGNOSIS_SCHEMA = (
    "column_name string, n_missing bigint, missing_pct double, mechanism string,"
    " explained_by string, explained_share double, fill_by string, fill_share double"
)


def diagnose_missing(df: DataFrame) -> DataFrame:
    """Return one diagnosis row for each column with missing values.

    ``mechanism`` is ``not_applicable`` if the values are structurally missing: either nearly all
    missing values fall in levels that are almost never populated, or the column is mostly empty
    and no factor explains it. It is ``pattern`` if missingness depends on another column, and
    ``random`` otherwise. ``explained_by`` is the best predictor of missingness, and ``fill_by`` is
    the best predictor of the values that is also populated where they are missing. The share
    columns give the fraction of variance each explains.
    """
    missing_counts = count_missing(df, df.columns)
    incomplete_cols = [name for name, n_missing in missing_counts.items() if n_missing]
    if not incomplete_cols:
        return local_frame(df.sparkSession, [], _DIAGNOSIS_SCHEMA)
    return _classify_mechanisms(
        _factor_strengths(_level_totals(nullify_non_finite(df), incomplete_cols))
    )


def _discrete_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType, BooleanType, IntegralType, DateType)


def _candidate_factors(df: DataFrame) -> list[tuple[str, Column]]:
    """Return candidate (column name, factor expression) pairs, with discrete factors first."""
    temporal_cols = columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    transforms = (
        (_discrete_columns(df), lambda value: value),
        (numeric_columns(df), _magnitude_bucket),
        (temporal_cols, lambda value: trunc(value, "month")),
        (
            columns_of_type(df, StringType),
            lambda value: trunc(parse_date(value, *DATE_FORMATS.values()), "month"),
        ),
    )
    factors = [
        (name, transform(col(quoted(name))))
        for names, transform in transforms
        for name in names
    ]
    remaining_cols = [name for name in df.columns if name not in dict(factors)]
    return factors + [
        (name, when(isnotnull(quoted(name)), True)) for name in remaining_cols
    ]


def _magnitude_bucket(value: Column) -> Column:
    bucket = floor(ln(F.abs(value.cast("double"))) * LEVELS_PER_MAGNITUDE)
    return when(value.isNotNull(), xxhash64(signum(value), bucket))


def _cells(
    df: DataFrame,
    factor_exprs: Sequence[Column],
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Explode each row into one row per factor: ``passthrough_cols``, ``factor_no``, ``level``."""
    hashes = array(*map(xxhash64, factor_exprs))
    null_hash = xxhash64(lit(None))
    # ``transform`` creates a codegen boundary, keeping the next generated method small enough to compile.
    levels = F.transform(hashes, lambda level: when(level != null_hash, level))
    # Plain ``posexplode`` makes Spark infer an empty-array filter that re-evaluates every factor.
    explode_sql = "posexplode_outer(levels) AS (factor_no, level)"
    return (
        df.select(*passthrough_cols, levels.alias("levels"))
        .selectExpr("*", explode_sql)
        .drop("levels")
    )


def _pool_rare_levels(cells_df: DataFrame, df: DataFrame) -> DataFrame:
    """Pool rare values before aggregating, as each would carry sums for every incomplete column.

    This pass only counts values, and each frequent value sets a bit in a fixed-size bitmap. A rare
    value that collides with a set bit keeps its level here and is pooled after aggregation.
    """
    discrete_cols = [col(quoted(name)) for name in _discrete_columns(df)]
    if not discrete_cols or df.count() <= MAX_SINGLE_SCAN_ROWS.of(df):
        return cells_df
    n_words = max(1, MAX_BROADCAST_BYTES.of(df) // _BYTES_PER_WORD)
    is_discrete_value = f"factor_no < {len(discrete_cols)} AND level IS NOT NULL"
    word_index = F.expr(
        f"if({is_discrete_value}, pmod(xxhash64(factor_no, level), {n_words}), NULL)"
    )
    bit_mask = "shiftleft(1L, int(level & 63))"

    counts_df = (
        _cells(df, discrete_cols)
        .filter(is_discrete_value)
        .groupBy("factor_no", "level")
        .count()
    )
    frequent_df = counts_df.filter(col("count") >= MIN_LEVEL_ROWS)
    bitmap_df = frequent_df.groupBy(word_index.alias("word_no")).agg(
        F.expr(f"bit_or({bit_mask}) AS word")
    )
    joined_df = cells_df.withColumn("word_no", word_index).join(
        broadcast(bitmap_df), "word_no", "left"
    )
    is_rare = f"{is_discrete_value} AND (coalesce(word, 0) & {bit_mask}) = 0"
    return joined_df.withColumn(
        "level", F.expr(f"if({is_rare}, {_POOLED_LEVEL}, level)")
    )


def _level_totals(df: DataFrame, incomplete_cols: Sequence[str]) -> DataFrame:
    """Aggregate row counts, non-null counts and score sums per factor, level and incomplete column.

    Numeric values are scored with a signed log transform to compress long tails. Other values get
    a deterministic hash-based score, so any predictor of the value also predicts the score.
    """
    numeric_cols = numeric_columns(df)

    def build_score_sql(name: str) -> str:
        if name in numeric_cols:
            return f"signum({quoted(name)}) * log1p(abs(double({quoted(name)})))"
        return f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) / 1e19 END"

    factor_names, factor_exprs = zip(*_candidate_factors(df))
    score_cols = [
        F.expr(build_score_sql(name)).alias(f"score_{i}")
        for i, name in enumerate(incomplete_cols)
    ]
    cells_df = _pool_rare_levels(_cells(df, factor_exprs, score_cols), df)
    agg_exprs = {"n_rows": "count(*)"}
    for i in range(len(incomplete_cols)):
        agg_exprs[f"n_known_{i}"] = f"count(score_{i})"
        agg_exprs[f"total_{i}"] = f"sum(score_{i})"
        agg_exprs[f"squares_{i}"] = f"sum(score_{i} * score_{i})"
    structs_sql = ", ".join(
        f"""struct({literal(name)} AS column_name, n_known_{i} AS n_known,
            total_{i} AS total, squares_{i} AS squares)"""
        for i, name in enumerate(incomplete_cols)
    )
    pooled_level_sql = (
        f"if(n_rows < {MIN_LEVEL_ROWS} AND level IS NOT NULL, {_POOLED_LEVEL}, level)"
    )
    return (
        cells_df.groupBy("factor_no", "level")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .groupBy("factor_no", F.expr(pooled_level_sql).alias("level"))
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .selectExpr(
            f"array({', '.join(map(literal, factor_names))})[factor_no] AS factor",
            *("factor_no", "level", "n_rows", f"inline(array({structs_sql}))"),
        )
    )


def _factor_strengths(level_totals_df: DataFrame) -> DataFrame:
    """Measure how well each factor explains each incomplete column's missingness and values."""
    n_missing_sql = "(n_rows - n_known)"
    is_structurally_missing = (
        f"level IS NOT NULL AND {n_missing_sql} >= {NEAR_TOTAL_THRESHOLD} * n_rows"
    )
    agg_exprs = {
        "n_all": "sum(n_rows)",
        "n_missing": f"sum({n_missing_sql})",
        "n_levels": "count(*)",
        "n_known_levels": "count_if(n_known > 0)",
        "n_void": f"sum(if({is_structurally_missing}, {n_missing_sql}, 0))",
        "n_fillable": f"sum(if(level IS NOT NULL AND n_known > 0, {n_missing_sql}, 0))",
        "of_gaps": _explained_variance_sql("n_rows", n_missing_sql, n_missing_sql),
        "of_values": _explained_variance_sql("n_known", "total", "squares"),
    }
    strengths_df = level_totals_df.groupBy("column_name", "factor", "factor_no").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    missingness_share = _chance_adjusted_share_sql("of_gaps", "n_all", "n_levels")
    value_share = _chance_adjusted_share_sql(
        "of_values", "(n_all - n_missing)", "n_known_levels"
    )
    return strengths_df.selectExpr(
        "*",
        f"{missingness_share} AS explained_share",
        f"{value_share} * n_fillable / n_missing AS fill_share",
    )


def _explained_variance_sql(count: str, total: str, sum_squares: str) -> str:
    """Return SQL for the between-level share of variance, or null if total variance is near zero."""
    correction = f"try_divide(pow(sum({total}), 2), sum({count}))"
    ss_total = f"(sum({sum_squares}) - {correction})"
    ss_between = f"(sum(try_divide(pow({total}, 2), {count})) - {correction})"
    return f"CASE WHEN {ss_total} > 1e-12 * sum({sum_squares}) THEN {ss_between} / {ss_total} END"


def _chance_adjusted_share_sql(share: str, n_rows: str, n_levels: str) -> str:
    """Return SQL for ``share`` adjusted for chance given ``n_levels``, or null if not significant."""
    chance_share = f"try_divide({n_levels} - 1, {n_rows} - 1)"
    chance_stddev = f"try_divide(sqrt(2 * ({n_levels} - 1)), {n_rows} - 1)"
    adjusted_share = f"try_divide({share} - {chance_share}, 1 - {chance_share})"
    is_significant = (
        f"{share} > {CHANCE_MARGIN} * {chance_share} + {MIN_Z_SCORE} * {chance_stddev}"
    )
    return f"CASE WHEN factor <> column_name AND {is_significant} THEN {adjusted_share} END"


def _classify_mechanisms(strengths_df: DataFrame) -> DataFrame:
    def build_best_factor_sql(share_col: str) -> str:
        # Round so that ties are broken by factor name, not by floating-point summation order.
        sort_key = f"struct(-round({share_col}, 6) AS weakness, factor, n_void)"
        return f"min({sort_key}) FILTER (WHERE {share_col} >= {MIN_EXPLAINED_SHARE})"

    best_factors_df = strengths_df.groupBy("column_name", "n_all", "n_missing").agg(
        F.expr(f"{build_best_factor_sql('explained_share')} AS gaps"),
        F.expr(f"{build_best_factor_sql('fill_share')} AS fill"),
    )
    mechanism_sql = f"""
        CASE WHEN gaps.n_void >= {NEAR_TOTAL_THRESHOLD} * n_missing THEN 'not_applicable'
             WHEN gaps IS NOT NULL THEN 'pattern'
             WHEN n_missing >= {MAJORITY_THRESHOLD} * n_all THEN 'not_applicable'
             ELSE 'random' END"""
    return best_factors_df.selectExpr(
        "column_name",
        "n_missing",
        "100D * n_missing / n_all AS missing_pct",
        f"{mechanism_sql} AS mechanism",
        "gaps.factor AS explained_by",
        "-gaps.weakness AS explained_share",
        "fill.factor AS fill_by",
        "-fill.weakness AS fill_share",
    )
