"""K-means segmentation of loans by income, balances, amount and installment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, desc, expr

from loanloom.functions.sql_text import double
from loanloom.loans.model_ready import SCALED_COLUMNS
from loanloom.operators.columns import with_sql_columns
from loanloom.plans.sizing import local_frame
from loanloom.plans.workspace import checkpoint
from loanloom.sources.parquet import save_parquet

MAX_ITERATIONS = 30

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02

Point = Sequence[float]

_CENTROIDS_SCHEMA = ", ".join(
    ["segment int", "n_loans bigint", *(f"{n} double" for n in SCALED_COLUMNS)]
)


def segment_loans(
    model_ready_df: DataFrame, centroids_path: str, n_segments: int = 5
) -> DataFrame:
    """Return each loan's k-means ``segment`` and its ``distance`` from the segment centroid.

    Loans with missing values are dropped. Centroids and segment sizes are written to
    ``centroids_path``.
    """
    features_df = checkpoint(model_ready_df.select("loan_id", *SCALED_COLUMNS)).dropna()
    centroids = _fit_centroids(features_df, n_segments)
    assigned_df, segments = _assign_segments(features_df, centroids)

    # K-means can leave a segment empty. Reseeding it with the loan farthest from its centroid
    # fills it, unless every loan already coincides with its centroid.
    for _ in range(n_segments):
        if len(segments) in (0, n_segments):
            break
        ranked_df = _with_distance(assigned_df, segments).orderBy(
            desc("distance"), "loan_id"
        )
        farthest = ranked_df.select(*SCALED_COLUMNS).first()
        assigned_df, segments = _assign_segments(
            features_df, [*(row.centre for row in segments), farthest]
        )

    summary = [(row.segment, row.n_loans, *row.centre) for row in segments]
    save_parquet(
        local_frame(features_df.sparkSession, summary, _CENTROIDS_SCHEMA).coalesce(1),
        centroids_path,
    )
    return _with_distance(assigned_df, segments).select(
        "loan_id", "segment", "distance"
    )


def _fit_centroids(features_df: DataFrame, n_segments: int) -> list[Point]:
    if features_df.isEmpty():
        return []
    vectors_df = features_df.select(
        array_to_vector(array(*SCALED_COLUMNS)).alias("features")
    )
    kmeans = KMeans(k=n_segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=0)
    return sorted(
        centroid.tolist() for centroid in kmeans.fit(vectors_df).clusterCenters()
    )


def _assign_segments(
    features_df: DataFrame, centroids: Sequence[Point]
) -> tuple[DataFrame, list[Row]]:
    """Assign rows to the nearest centroid; also return each non-empty segment's size and mean."""
    distances_sql = f"array({', '.join(map(_squared_distance_sql, centroids)) or '0D'})"
    assigned_df = with_sql_columns(
        features_df, {"distances": distances_sql}
    ).selectExpr(
        "*", "int(array_position(distances, array_min(distances))) - 1 AS segment"
    )
    means = array(*(avg(name) for name in SCALED_COLUMNS)).alias("centre")
    segments_df = assigned_df.groupBy("segment").agg(expr("count(*) AS n_loans"), means)
    return assigned_df, sorted(segments_df.collect())


def _with_distance(assigned_df: DataFrame, segments: Sequence[Row]) -> DataFrame:
    cases = " ".join(
        f"WHEN {row.segment} THEN {_squared_distance_sql(row.centre)}"
        for row in segments
    )
    return with_sql_columns(
        assigned_df, {"distance": f"sqrt(CASE segment {cases} END)" if cases else "0D"}
    )


def _squared_distance_sql(centre: Point) -> str:
    diffs = [
        f"({name} - {double(coord)})"
        for name, coord in zip(SCALED_COLUMNS, centre, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
