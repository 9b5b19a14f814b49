"""Tests for byte-pair encoding and best-fit packing."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.byte_pairs import BytePairTokenizer
from loanloom.llm.packing import OpenWindows, assemble_sequences, pack_documents
from loanloom.llm.queries import BYTE_PAIR_FILE, tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, generate_text
from tests.support import assert_same_rows

TRICKY_TEXT = st.text(" \n\t\r\x0b\x1c\x85\xa0  　'sltA1.é€漢🙂", max_size=30)


@pytest.fixture(scope="module")
def vocabulary_file():
    return tokenizer_file(BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def byte_pairs(vocabulary_file):
    return BytePairTokenizer.load(vocabulary_file)


@pytest.fixture(scope="module")
def ids_of(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TRICKY_TEXT, min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(byte_pairs, ids_of, texts):
    token_ids, lengths = byte_pairs.encode(pa.array(texts, pa.string()))
    ids_by_text = np.split(token_ids, np.cumsum(lengths)[:-1])
    assert [ids.tolist() for ids in ids_by_text] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(tokenizer_file("word_bpe_49k.json"))


@given(st.integers(1, 33), st.lists(st.integers(0, 1000), max_size=60))
def test_selects_best_fit_window(capacity, sizes):
    windows, fill_levels = OpenWindows(capacity), []
    for length in (size % capacity + 1 for size in sizes):
        expected_offset = max(
            (used for used in fill_levels if used + length <= capacity), default=0
        )
        window, offset = windows.place(length)
        fill_levels += [0] * (window == len(fill_levels))
        assert offset == expected_offset == fill_levels[window]
        fill_levels[window] += length


def test_every_token_is_packed_exactly_once(spark, vocabulary_file, ids_of):
    rows = [*EDGE_CASE_DOCUMENTS, (20, " a" * 255), (21, " a" * 511), (21, " a" * 256)]
    packed = pack_documents(
        make_documents(spark, rows), vocabulary_file, 256, 7, shard_documents=6
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 256, 9).collect()
    }

    ids_by_row = defaultdict(list)
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids, reassembled = (
            np.frombuffer(sequences[piece.sequence_id].ids, "<u4"),
            ids_by_row[piece[:2]],
        )
        assert piece.start == len(reassembled)
        assert piece.length == min(256, piece.doc_tokens - piece.start)
        reassembled += token_ids[piece.offset : piece.offset + piece.length].tolist()
    assert_same_rows(
        [(doc_id, token_ids) for (doc_id, _), token_ids in ids_by_row.items()],
        [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows],
    )

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    for sequence_id, end in end_offsets.items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[end:].tolist() == [
            9
        ] * (256 - end)


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary_file):
    docs = make_documents(
        spark, [(n, generate_text(n % 7, 5 + n % 7)) for n in range(200)]
    )
    pieces, repartitioned_pieces = (
        sorted(pack_documents(df, vocabulary_file, 64, shard_documents=100).collect())
        for df in (docs, docs.repartition(2))
    )
    assert pieces == repartitioned_pieces


def test_duplicates_get_different_sequences_regardless_of_partitioning(
    spark, vocabulary_file
):
    rows = [
        (n, generate_text(n, 1 + n))
        for copy_no in range(6)
        for n in range(40)
        if copy_no <= n % 6
    ]
    docs = make_documents(spark, rows)
    pieces, repartitioned_pieces = (
        sorted(pack_documents(df, vocabulary_file, 64, shard_documents=50).collect())
        for df in (docs, docs.repartition(2))
    )
    assert pieces == repartitioned_pieces
    assert len({piece.row_key for piece in pieces}) == len(rows)
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) == len(pieces)


def test_many_duplicates_are_split_across_shards_and_packed_tightly(
    spark, vocabulary_file
):
    n_rows, n_shards = 12_000, 4
    docs = spark.range(n_rows, numPartitions=6).selectExpr(
        "1 AS doc_id", "' a a a' AS text"
    )
    packed = pack_documents(
        docs, vocabulary_file, 16, shard_documents=n_rows // n_shards
    )
    pieces = packed.toPandas()
    assert pieces.row_key.nunique() == len(pieces) == n_rows
    assert (pieces.sequence_id % n_shards).nunique() > 1
    assert pieces.length.sum() > 0.95 * 16 * pieces.sequence_id.nunique()


def test_handles_empty_input(spark, vocabulary_file):
    assert pack_documents(make_documents(spark, []), vocabulary_file).isEmpty()
