"""Tests comparing PPM and the word baseline with sequential reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanloom.llm.ppm import PpmModel
from loanloom.llm.scoring import score_documents
from loanloom.llm.word_model import WordModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

TRAINING_DOCUMENTS = [
    (1, None),
    (None, "It's Ünï"),
    *((n, generate_text(n, 60)) for n in (10, 10, 20, 21, 22)),
]


def context_byte_pairs(text, order):
    """Return a (context, byte) pair for each byte to be predicted."""
    data = b"\n" * order + b" ".join(split_words(text)) + b"\n"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def sequential_ppm(texts, order):
    """Train PPM byte by byte and return a function mapping (context, byte) to a log-probability."""
    context_counts = defaultdict(Counter)
    for text in texts:
        for context, byte in context_byte_pairs(text, order):
            for start in range(order + 1):
                context_counts[context[start:]][byte] += 1
                if context_counts[context[start:]][byte] > 1:
                    break

    def log_prob(context, byte):
        prob, excluded = 1.0, set()
        for successors in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            escape_count = len(successors) / 2
            total = escape_count + sum(
                n - 0.5 for symbol, n in successors.items() if symbol not in excluded
            )
            if byte in successors:
                return math.log10(prob * (successors[byte] - 0.5) / total)
            prob *= escape_count / total
            excluded |= set(successors)
        return math.log10(prob / (256 - len(excluded)))

    return log_prob


@pytest.mark.parametrize(("order", "n_broadcast"), [(5, 200), (3, 0)])
def test_scores_match_sequential_models(spark, order, n_broadcast):
    training_docs = make_documents(spark, TRAINING_DOCUMENTS)
    models = {
        "ppm": PpmModel.fit(training_docs, order, n_broadcast),
        "words": WordModel.fit(training_docs, n_broadcast=n_broadcast // 10),
    }
    scored = score_documents(make_documents(spark, EDGE_CASE_DOCUMENTS), models)

    log_prob = sequential_ppm([text for _, text in TRAINING_DOCUMENTS], order)
    counts = Counter(
        token for _, text in TRAINING_DOCUMENTS for token in [*split_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def get_expected_row(doc_id, text):
        tokens = [*split_words(text), None]
        ngrams = Counter(context_byte_pairs(text, order))
        word_log_prob = math.fsum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        ppm_log_prob = math.fsum(n * log_prob(*ngram) for ngram, n in ngrams.items())
        return (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            word_log_prob,
            ngrams.total(),
            ppm_log_prob,
        )

    assert models["words"].n_tokens == counts.total()
    assert_same_rows(
        scored.select("doc_id", "words.*", "ppm.n_keys", "ppm.log10_prob").collect(),
        [get_expected_row(*row) for row in EDGE_CASE_DOCUMENTS],
    )


def test_byte_probabilities_sum_to_one(spark, frame):
    contexts = [b"\n" * 5, b" kalo", b"zzzka", b"\x01" * 5]
    ngram_keys = [
        int.from_bytes(c + bytes([byte]), "little")
        for c in contexts
        for byte in range(256)
    ]
    log_probs = PpmModel.fit(make_documents(spark, TRAINING_DOCUMENTS)).log_probs(
        frame("key long", ngram_keys)
    )
    sums = log_probs.groupBy(col("key") % 2**40).agg(
        F.sum(F.pow(lit(10), "log10_prob"))
    )
    assert [row[1] for row in sums.collect()] == pytest.approx([1] * len(contexts))


def test_handles_empty_training_and_scoring_input(spark):
    empty_docs = make_documents(spark, [])
    models = {"ppm": PpmModel.fit(empty_docs), "words": WordModel.fit(empty_docs)}
    scored = score_documents(make_documents(spark, [(1, "ab")]), models).first()
    assert scored.ppm.log10_prob == pytest.approx(-3 * math.log10(256))
    assert tuple(scored.words) == (2, 0, 0.0)
    assert score_documents(empty_docs, models).isEmpty()


def test_rejects_order_too_large_for_key(spark):
    with pytest.raises(ValueError, match="order"):
        PpmModel.fit(make_documents(spark, []), order=6)
