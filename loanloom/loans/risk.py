"""Train and evaluate a non-payment risk model on the model-ready table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loanloom.functions.sql_text import double, quoted
from loanloom.loans.cleaning import JOINT_INCOME
from loanloom.loans.model_ready import SCALED_COLUMNS, UNPAID_STATUSES
from loanloom.operators.columns import ReportedTable
from loanloom.operators.encoding import any_flag_set, flag_columns
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import local_frame
from loanloom.plans.workspace import checkpoint
from loanloom.sources.storage import read_json, write_json

# State and employment length are excluded because their codes are alphabetical, not ordinal.
FEATURE_COLUMNS = (
    "letter_grade",
    "int_rate",
    "term",
    JOINT_INCOME,
    "pymnt_plan",
    *SCALED_COLUMNS,
)

# Use light L2 regularization because each set of one-hot columns sums to one and is collinear.
REG_PARAM = 0.01
MAX_ITERATIONS = 25
TOLERANCE = 1e-3


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model that imputes missing features with their training means."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_columns: Sequence[str]) -> RiskModel:
        """Fit on the ``unpaid`` label. If either class is absent, return a constant-risk model."""
        n_rows, n_unpaid, *raw_means = train_df.selectExpr(
            "count(*)",
            "count_if(unpaid = 1)",
            *(f"avg({quoted(name)})" for name in feature_columns),
        ).first()
        if n_unpaid in (0, n_rows):
            return cls(math.log((n_unpaid + 1) / (n_rows - n_unpaid + 1)), {}, {})

        means = {
            name: mean or 0.0
            for name, mean in zip(feature_columns, raw_means, strict=True)
        }
        feature_array = expr(
            f"array({', '.join(_mean_imputed_sql(name, means) for name in feature_columns)})"
        )
        estimator = LogisticRegression(
            labelCol="unpaid", regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(
            train_df.select("unpaid", array_to_vector(feature_array).alias("features"))
        )
        weights = dict(
            zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(
            model.intercept,
            {name: weight for name, weight in weights.items() if weight},
            means,
        )

    def risk(self) -> Column:
        """Return the predicted non-payment probability for a model-ready loan; never null."""
        terms = [
            f"{double(w)} * {_mean_imputed_sql(name, self.means)}"
            for name, w in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([double(self.intercept), *terms])})))")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written by ``save``."""
        params = read_json(spark, path)
        if params is None:
            raise FileNotFoundError(f"there is no saved model at {path}")
        return cls(**params)


def _mean_imputed_sql(name: str, means: dict[str, float]) -> str:
    return f"coalesce({quoted(name)}, {double(means[name])})"


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC for ``risk`` against the ``unpaid`` label, counting ties as 0.5."""
    counts_by_score = scored.groupBy("risk").agg(
        expr("double(count_if(unpaid = 1)) AS n_unpaid"),
        expr("double(count_if(unpaid = 0)) AS n_paid"),
    )
    cumulative = WindowSums(["risk"], running={"paid_through": "n_paid"}).over_summary(
        counts_by_score
    )
    u_statistic = "sum(n_unpaid * (paid_through - n_paid / 2))"
    return cumulative.selectExpr(
        f"try_divide({u_statistic}, sum(n_unpaid) * sum(n_paid))"
    ).first()[0]


def score_recent_loans(
    model_ready: DataFrame, model_path: str, cutoff_year: int
) -> ReportedTable:
    """Train on loans issued before ``cutoff_year``, save the model and score the later loans.

    The report contains the ROC AUC on this holdout set.
    """
    spark = model_ready.sparkSession
    one_hot_columns = flag_columns(model_ready)
    statuses = [
        category
        for source, category in one_hot_columns.values()
        if source == "loan_status"
    ]
    feature_columns = [
        *FEATURE_COLUMNS,
        *(
            name
            for name, (source, _) in one_hot_columns.items()
            if source != "loan_status"
        ),
    ]

    labelled = model_ready.select(
        "loan_id",
        "issue_year",
        any_flag_set(model_ready, "loan_status", *statuses).alias("has_status"),
        any_flag_set(model_ready, "loan_status", *UNPAID_STATUSES).alias("unpaid"),
        *feature_columns,
    )
    examples = checkpoint(labelled).filter("has_status = 1")
    is_holdout = col("issue_year") >= cutoff_year
    RiskModel.fit(examples.filter(~is_holdout), feature_columns).save(spark, model_path)

    risk = RiskModel.load(spark, model_path).risk()
    scored = examples.filter(is_holdout).select("loan_id", "unpaid", risk.alias("risk"))
    report = local_frame(spark, [(area_under_roc(scored),)], "area_under_roc double")
    return ReportedTable(scored, report)
