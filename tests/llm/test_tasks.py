"""Tests for the size of the batches that Spark passes to Python tasks."""

from loanloom.llm.tasks import TRANSFER_BYTES, TRANSFER_SETTING, map_partitions
from tests.support import settings

ROW_BYTES = 100_000


def get_batch_sizes(spark):
    texts = spark.range(300, numPartitions=1).selectExpr(
        f"lpad(id, {ROW_BYTES}, 'x') AS text"
    )
    sizes = map_partitions(
        texts, lambda batches: ([[len(batch)]] for batch in batches), "n long"
    )
    return [row.n for row in sizes.collect()]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = get_batch_sizes(spark)
    assert sum(sizes) == 300
    assert max(sizes) <= TRANSFER_BYTES // ROW_BYTES + 1


def test_respects_session_batch_size_limit(spark):
    with settings(spark, {TRANSFER_SETTING: str(10 * ROW_BYTES)}):
        assert max(get_batch_sizes(spark)) == 10
