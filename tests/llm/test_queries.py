"""Tests for the corpus queries and pipeline on the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, length, lit

from corpus_pipeline import STAGES
from loanloom.llm import queries
from loanloom.plans.workspace import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import assert_matches_sql, get_data_dir, collect_column


def test_ppm_has_low_bits_per_byte_on_held_out_text(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 10 == 0 for n in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert scores.bits_per_byte[scores.held_out].median() < 2.5


def test_predicts_held_out_quality_labels(spark, sample_dir):
    labels = queries.read_corpus(spark, sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    pass_rates = dict(held_out.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_archived_pages_match_reference_sql(spark, sample_dir, tmp_path):
    pages = queries.read_corpus(spark, sample_dir, "pages")
    copies = pages.selectExpr(
        "-page_id - 1", "url", "if(page_id % 3 = 0, html, left(html, 99))"
    )
    pages.union(copies).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    archived = queries.warc_round_trip_pages(spark, str(tmp_path))
    assert_matches_sql(archived, connection, queries.ARCHIVED_PAGES_SQL)


def test_packing_needs_little_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()


def stage_outputs(spark, docs, folder):
    return [
        docs := materialize(stage(spark, docs, folder), name) for name, stage in STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    docs = queries.read_corpus(spark, sample_dir)
    filtered, deduplicated, mixed, packed = stage_outputs(spark, docs, sample_dir)
    assert filtered.dtypes == deduplicated.dtypes == mixed.dtypes == docs.dtypes
    ids_by_stage = [
        collect_column(df, "doc_id") for df in (docs, filtered, deduplicated, mixed)
    ]
    assert (
        set(ids_by_stage[0])
        > set(ids_by_stage[1])
        > set(ids_by_stage[2])
        > set(ids_by_stage[3])
    )
    assert deduplicated.select("text").distinct().count() == len(ids_by_stage[2])
    assert sorted(collect_column(packed.where("start = 0"), "doc_id")) == sorted(
        ids_by_stage[3]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, rows):
    extra_columns = {"source": lit(None).cast("string"), "n_chars": length("text")}
    docs = make_documents(spark, rows).withColumns(extra_columns)
    folder = get_data_dir("sf0.001")
    filtered, deduplicated, mixed, packed = (
        stage(spark, docs, folder) for _, stage in STAGES
    )
    assert filtered.dtypes == deduplicated.dtypes == mixed.dtypes == docs.dtypes
    ids = {doc_id for doc_id, _ in rows}
    assert set(collect_column(filtered, "doc_id")) <= ids - {1, 2, 3}
    assert sorted(collect_column(deduplicated, "doc_id"), key=str) == sorted(
        ids - {5}, key=str
    )
    assert set(collect_column(mixed, "doc_id")) <= ids
    assert packed.where("start = 0").count() == len(rows)
