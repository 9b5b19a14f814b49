"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from loanloom.llm.mixing import Mixture, mix_sources, compute_sampling_rates
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def make_corpus(spark, n_docs):
    """Build equal-length documents whose sources are 2/3 ``large``, 1/6 ``small`` and 1/6 null."""
    source_expr = (
        "CASE id % 6 WHEN 0 THEN 'small' WHEN 1 THEN NULL ELSE 'large' END AS source"
    )
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr, "4L AS n_chars"
    )


def poisson_quantile(rate, prob):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > prob)


def test_sampling_rates_yield_target_shares(spark):
    temperature_rates = compute_sampling_rates(make_corpus(spark, 60))
    assert_same_rows(
        temperature_rates.collect(),
        [(None, 50, 0.25, 1.5), ("small", 50, 0.25, 1.5), ("large", 200, 0.5, 0.75)],
    )
    weighted_mixture = Mixture({None: 3, "small": 1, "absent": 4}, epochs=2)
    weighted_rates = compute_sampling_rates(make_corpus(spark, 60), weighted_mixture)
    assert collect_sorted_rows(weighted_rates, "source", "rate") == [
        (None, 9.0),
        ("large", 0.0),
        ("small", 3.0),
    ]


@pytest.mark.parametrize(("rate", "n_docs"), [(0.05, 2000), (2.5, 500), (1500, 6)])
def test_copy_counts_match_inverse_poisson_cdf(spark, rate, n_docs):
    docs = make_corpus(spark, n_docs)
    mixed = mix_sources(docs, Mixture(temperature=1, epochs=rate, seed=7))
    hashes = docs.select("doc_id", xxhash64(lit(7), "doc_id", "text")).collect()
    expected = {
        doc_id: poisson_quantile(rate, doc_hash % 2**64 / 2**64)
        for doc_id, doc_hash in hashes
    }
    assert Counter(dict(mixed.groupBy("doc_id").count().collect())) == Counter(expected)


def test_output_is_deterministically_shuffled_with_target_shares(spark, either_way):
    docs = make_corpus(spark, 6000)
    mixture = Mixture({"small": 3, None: 1})
    mixed = mix_sources(docs, mixture, "copy_no", "position")
    rows = mixed.collect()
    assert (
        rows
        == mix_sources(docs.repartition(3), mixture, "copy_no", "position").collect()
    )
    assert rows == sorted(rows, key=lambda row: row.position)
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)
    assert len(rows) == pytest.approx(6000, rel=0.05)
    head_counts = Counter(row.source for row in rows[:2000])
    assert head_counts == pytest.approx({"small": 1500, None: 500}, rel=0.15)
    assert "Python" not in get_query_plan(mixed)


def test_edge_case_rows_pass_through_unchanged(spark):
    extra_columns = {
        "source": lit(None).cast("string"),
        "n_chars": -col("doc_id"),
        "a.b": lit(1),
    }
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS).withColumns(extra_columns)
    mixed = mix_sources(docs, Mixture(epochs=6))
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed.distinct()) == collect_sorted_rows(docs.distinct())
    assert mix_sources(docs, copy_column="copy").dtypes[-1] == ("copy", "int")


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_corpus(spark, 0)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        Mixture({"small": -1})
