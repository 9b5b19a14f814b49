"""Transform raw loans into a numeric feature table and a lookup of imputed and encoded values.

Fitting and applying are separate steps. Fitting scans a few narrow columns. Applying is a single
pass that can be rerun on unseen loans using the saved rules.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.functions.text import extract_first_integer
from loanloom.loans.cleaning import (
    IMPUTATION_LABELS,
    NOT_SPECIFIED,
    CleaningRules,
    normalize_categories,
)
from loanloom.loans.features import add_features, fit_features, with_letter_grade
from loanloom.operators.columns import booleans_to_integers, nullify_non_finite
from loanloom.operators.encoding import Codebook, merge_rare_categories, one_hot_encode
from loanloom.operators.lookup import build_fill_entries, merge_entries
from loanloom.operators.quantiles import Quartiles
from loanloom.operators.scaling import ScalerStats, fit_scaler_stats, standardize
from loanloom.plans.concurrency import run_concurrently
from loanloom.sources.encoded_table import EncodedTable
from loanloom.sources.parquet import save_parquet
from loanloom.sources.storage import read_json, write_json

LABEL_ENCODED_COLUMNS = ("emp_length", "letter_grade", "state")
ONE_HOT_COLUMNS = (
    "home_ownership",
    "verification_status",
    "loan_status",
    "loan_type",
    "purpose",
)
SCALED_COLUMNS = (
    "annual_inc",
    "avg_cur_bal",
    "tot_cur_bal",
    "loan_amount",
    "monthly_installment",
)

# The statuses of a loan that is not being paid as agreed.
UNPAID_STATUSES = ("Charged Off", "Default", "Late (16-30 days)", "Late (31-120 days)")

RARE_PURPOSE_PCT = 1
OTHER_PURPOSE = "other"


def prepare_categorical_columns(loans: DataFrame) -> DataFrame:
    """Normalize raw categorical columns to match the feature table. Requires no fitting."""
    return with_letter_grade(normalize_categories(loans)).fillna(
        {"emp_length": NOT_SPECIFIED}
    )


@dataclass(frozen=True)
class EncodingRules:
    """Fitted category encodings and the loan purposes frequent enough to keep."""

    codebook: Codebook
    common_purposes: list[str]

    @classmethod
    def fit(cls, loans: DataFrame) -> EncodingRules:
        """Fit all category vocabularies in a single scan of the raw loans."""
        codebook = Codebook.fit(
            prepare_categorical_columns(loans),
            [*LABEL_ENCODED_COLUMNS, *ONE_HOT_COLUMNS, "term"],
        )
        # emp_length is never null after imputation, so its count avoids a separate row count.
        n_loans = codebook.n_filled("emp_length")
        return cls(
            codebook, codebook.common_values("purpose", n_loans, RARE_PURPOSE_PCT)
        )

    @cached_property
    def flags(self) -> dict[str, list[str]]:
        """The one-hot categories per column, collected lazily when the wide table is built."""
        categories = self.codebook.flag_values(
            [name for name in ONE_HOT_COLUMNS if name != "purpose"]
        )
        common = self.common_purposes
        has_rare = self.codebook.sizes().get("purpose", 0) > len(common)
        return {
            **categories,
            "purpose": sorted({*common, OTHER_PURPOSE}) if has_rare else common,
        }

    def apply(self, features: DataFrame) -> DataFrame:
        """Encode all categorical features as numeric columns."""
        prepared = features.drop("grade", "emp_title").withColumn(
            "term", extract_first_integer("term")
        )
        encoded = self.codebook.encode(
            prepared, {name: name for name in LABEL_ENCODED_COLUMNS}
        )
        merged = merge_rare_categories(
            encoded, "purpose", self.common_purposes, OTHER_PURPOSE
        )
        return one_hot_encode(booleans_to_integers(merged), self.flags)

    def entries(self) -> list[DataFrame]:
        """Build lookup entries for the encodings using only the fitted vocabularies."""
        codes = self.codebook.entries(*LABEL_ENCODED_COLUMNS)
        terms = self.codebook.entries("term").withColumn(
            "code", extract_first_integer("original")
        )
        purposes = self.codebook.entries("purpose").withColumn("code", col("original"))
        merged = merge_rare_categories(
            purposes, "code", self.common_purposes, OTHER_PURPOSE
        )
        return [
            df.selectExpr("column_name", "original", "string(code) AS encoded")
            for df in (codes, terms, merged.filter("code <> original"))
        ]


@dataclass(frozen=True)
class ModelReadyRules:
    """The cleaning, encoding and scaling parameters fitted on a loan table."""

    cleaning: CleaningRules
    encoding: EncodingRules
    scales: dict[str, ScalerStats]

    def apply(self, loans: DataFrame) -> DataFrame:
        """Make raw loans model-ready without refitting. Extra columns pass through."""
        return self.finish(add_features(self.cleaning.apply(loans)))

    def finish(self, features: DataFrame) -> DataFrame:
        """Standardize and encode loans whose features have already been derived."""
        return self.encoding.apply(standardize(features, self.scales))

    def save(self, folder: str) -> None:
        """Save the codebook as Parquet and the remaining parameters as JSON."""
        codes = save_parquet(
            self.encoding.codebook.table.hint("rebalance"), f"{folder}/codes"
        )
        params = {
            "summaries": asdict(self.cleaning)["summaries"],
            "common_purposes": self.encoding.common_purposes,
            "scales": {name: asdict(stats) for name, stats in self.scales.items()},
        }
        write_json(codes.sparkSession, f"{folder}/rules.json", params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelReadyRules:
        """Load rules written by ``save``."""
        params = read_json(spark, f"{folder}/rules.json")
        if params is None:
            raise FileNotFoundError(f"there are no saved rules at {folder}")
        codebook = Codebook(spark.read.parquet(f"{folder}/codes"))
        return cls(
            CleaningRules(
                {
                    name: Quartiles(**stats)
                    for name, stats in params["summaries"].items()
                }
            ),
            EncodingRules(codebook, params["common_purposes"]),
            {name: ScalerStats(**stats) for name, stats in params["scales"].items()},
        )


@dataclass(frozen=True)
class PreparedLoans:
    """Raw loans, their fitted rules, and the tables derived from them."""

    loans: DataFrame
    features: DataFrame
    rules: ModelReadyRules

    def model_ready(self) -> DataFrame:
        """Return the numeric feature table, with one column per one-hot category."""
        return self.rules.finish(self.features)

    def tables(self) -> EncodedTable:
        """Return the model-ready table and its lookup table, ready to be saved."""
        lookup = lookup_table(self.loans, self.rules.cleaning, self.rules.encoding)
        return EncodedTable(self.model_ready(), lookup)


def fit_numeric_features(
    loans: DataFrame,
) -> tuple[CleaningRules, DataFrame, dict[str, ScalerStats]]:
    """Fit on raw loans and return the cleaning rules, derived features and scaler statistics."""
    cleaning, features = fit_features(loans)
    # The scaled columns are cheap to recompute, so skip the shuffle that repartitions the features.
    return (
        cleaning,
        features,
        fit_scaler_stats(add_features(cleaning.apply(loans)), SCALED_COLUMNS),
    )


def prepare_loans(loans: DataFrame) -> PreparedLoans:
    """Fit the numeric and categorical rules concurrently, since they use different columns."""
    (cleaning, features, scaler_stats), encoding = run_concurrently(
        loans.sparkSession,
        lambda: fit_numeric_features(loans),
        lambda: EncodingRules.fit(loans),
    )
    return PreparedLoans(
        loans, features, ModelReadyRules(cleaning, encoding, scaler_stats)
    )


def lookup_table(
    loans: DataFrame, cleaning: CleaningRules, encoding: EncodingRules
) -> DataFrame:
    """Build a lookup of every imputation and encoding the rules apply to their training loans."""
    fill_entries = build_fill_entries(
        nullify_non_finite(loans), cleaning.fills(), IMPUTATION_LABELS
    )
    return merge_entries(fill_entries, *encoding.entries())
