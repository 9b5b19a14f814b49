"""An additive model of a numeric target from categorical factors (Tukey's median polish)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from loanloom.functions.sql_text import double, quoted
from loanloom.operators.columns import with_sql_columns
from loanloom.operators.joins import join_lookup
from loanloom.plans.workspace import checkpoint

# After the first factor, a category with this many observations has its effect shrunk by half.
SHRINKAGE = 20

# Approximate median from a small mergeable sketch, with a relative rank error of at most 0.001.
_APPROX_MEDIAN_SQL = "percentile_approx({}, 0.5, 1000)"


@dataclass(frozen=True)
class MedianModel:
    """Predicts the global median plus one effect per factor, clipped to the observed range.

    Each effect is the median residual after the preceding factors, so no factor can increase the
    absolute training error. Null is its own category; unseen categories have zero effect.
    """

    centre: float | None
    least: float | None
    greatest: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, target_col: str, factors: Sequence[str]) -> MedianModel:
        """Fit on rows with a non-null target, one scan per factor. List factors strongest first."""
        target_sql = quoted(target_col)
        train_df = df.filter(f"{target_sql} IS NOT NULL")
        stat_exprs = [
            _APPROX_MEDIAN_SQL.format(target_sql),
            f"min({target_sql})",
            f"max({target_sql})",
        ]
        median, min_value, max_value = train_df.selectExpr(*stat_exprs).first()

        effects = {}
        estimates_df = with_sql_columns(train_df, {"_estimate": double(median)})
        for factor in factors:
            shrinkage_weight = f"count(*) / (count(*) + {SHRINKAGE if effects else 0})"
            effect = expr(
                f"{_APPROX_MEDIAN_SQL.format(f'{target_sql} - _estimate')} * ({shrinkage_weight}) AS _effect"
            )
            by_category = estimates_df.groupBy(
                struct(quoted(factor)).alias("_category")
            )
            effects[factor] = checkpoint(by_category.agg(effect))
            estimates_df = _add_effect(estimates_df, factor, effects[factor])
        return cls(median, min_value, max_value, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column, which is null only if there were no non-null training targets."""
        estimates_df = with_sql_columns(df, {"_estimate": double(self.centre)})
        for factor, effects_df in self.effects.items():
            estimates_df = _add_effect(estimates_df, factor, effects_df)
        clipped_sql = (
            f"least(greatest(_estimate, {double(self.least)}), {double(self.greatest)})"
        )
        return with_sql_columns(estimates_df, {output_col: clipped_sql}).drop(
            "_estimate"
        )


def _add_effect(df: DataFrame, factor: str, effects_df: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = df.withColumn("_category", struct(quoted(factor)))
    joined_df = join_lookup(keyed_df, effects_df, ["_category"])
    updated_df = with_sql_columns(
        joined_df, {"_estimate": "_estimate + coalesce(_effect, 0)"}
    )
    return updated_df.drop("_category", "_effect")
