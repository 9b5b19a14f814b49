"""Mix sources to target weights by Poisson resampling, using only built-in Spark SQL functions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, struct, xxhash64

from loanloom.operators.joins import join_lookup
from loanloom.plans.sizing import local_frame
from loanloom.plans.workspace import checkpoint

_PARTITION_SIZE = 32 << 20

# The probability mass beyond this distance from the mean is negligible in double precision.
_POISSON_TAIL_WIDTH_SQL = "9 * sqrt(rate) + 12"

# Probabilities are computed relative to that of the lowest count to avoid underflow at large means.
_POISSON_CDF_SQL = f"""
    aggregate(
        sequence(lowest + 1, ceil(rate + {_POISSON_TAIL_WIDTH_SQL})),
        named_struct('chance', 1d, 'sums', array(1d)),
        (so_far, k) -> named_struct(
            'chance', so_far.chance * rate / k,
            'sums', array_append(
                so_far.sums, element_at(so_far.sums, -1) + so_far.chance * rate / k)),
        whole -> transform(whole.sums, sum -> sum / element_at(whole.sums, -1)))
"""


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target share of each ``source`` and the total output size.

    ``weights`` maps source names to relative weights. Unlisted sources are dropped, and the share
    of a source with no documents is redistributed. Without ``weights``, a source's share is
    proportional to its size raised to ``1 / temperature``. The output size is ``epochs`` times the
    input size. Each document contributes its ``size`` column plus one, with null or negative sizes
    treated as 0.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    size: str = "n_chars"
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.epochs, *(self.weights or {}).values()]
        if self.temperature <= 0 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "temperature must be positive, and epochs and weights not negative"
            )


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the ``size``, target ``share`` and ``rate`` (mean copies per row) by ``source``."""
    doc_size = greatest(docs[mixture.size].cast("double"), lit(0.0)) + 1
    doc_sizes = docs.select(
        col("source").cast("string").alias("source"), doc_size.alias("size")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if mixture.weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / mixture.temperature))
    else:
        rows = [(name, float(weight)) for name, weight in mixture.weights.items()]
        target_weights = local_frame(
            docs.sparkSession, rows, "name string, weight double"
        )
        sources = sources.join(target_weights, expr("source <=> name"), "left").fillna(
            {"weight": 0}
        )

    sources = checkpoint(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_size or 0.0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    copy_column: str | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times, in a global random order.

    The mean is the sampling rate of the row's source, with null treated as its own source. Counts
    and order are derived from a null-safe hash of the seed, ``doc_id`` and ``text``, so results
    are deterministic across task retries and clusters, and duplicate rows get equal counts. Texts
    and all other columns pass through unchanged, and empty input gives empty output. If set,
    ``copy_column`` holds the zero-based copy index and ``order_column`` the sort key in [0, 1);
    each replaces any existing column of the same name.

    Rows are shuffled once, by that sort key, so a dominant source causes no partition skew.
    """
    rates = compute_sampling_rates(docs, mixture)
    min_copies = expr(f"greatest(0, floor(rate - ({_POISSON_TAIL_WIDTH_SQL})))")
    cdf_lookup = rates.withColumn("lowest", min_copies).selectExpr(
        "array(source) AS key", "lowest", f"{_POISSON_CDF_SQL} AS chances"
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        array(col("source").cast("string")).alias("key"),
        xxhash64(lit(mixture.seed), "doc_id", "text").alias("draw"),
    )
    n_copies = f"int(lowest + size(filter(chances, chance -> chance <= {_hash_to_uniform('draw')})))"
    copies = join_lookup(keyed_docs, cdf_lookup, ["key"]).selectExpr(
        "doc", "draw", f"posexplode(array_repeat(true, {n_copies})) AS (copy, made)"
    )
    with_sort_key = copies.selectExpr(
        "doc", "copy", f"{_hash_to_uniform('xxhash64(draw, copy)')} AS place"
    )

    # The sort key is uniform, so equal-width ranges balance partitions without a sampling pass.
    output_size = rates.agg(F.sum(col("size") * col("rate"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(output_size / _PARTITION_SIZE))
    partitioned = with_sort_key.repartitionById(
        n_partitions, (col("place") * n_partitions).cast("int")
    )

    extra_columns = {
        name: column
        for name, column in ((copy_column, "copy"), (order_column, "place"))
        if name
    }
    replaced_columns = {name.lower() for name in extra_columns}
    return partitioned.sortWithinPartitions("place").select(
        *(
            col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() not in replaced_columns
        ),
        *(col(column).alias(name) for name, column in extra_columns.items()),
    )


def _hash_to_uniform(hash_expr: str) -> str:
    """Build a SQL expression that maps the upper 53 bits of a hash to a double in [0, 1)."""
    return f"shiftrightunsigned({hash_expr}, 11) / {2**53}d"
