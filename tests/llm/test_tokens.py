"""Test counting, encoding, decoding and packing against reference tokenizers on unsplit texts."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import bpe, reports
from postflow.llm.arrays import compact, restore_compacted
from postflow.llm.corpus import get_tokenizer_path
from postflow.llm.packing import (
    pack_documents,
    build_padded_sequences,
    iter_piece_lengths,
)
from postflow.llm.token_counts import count_tokens
from tests.llm.support import (
    make_edge_case_documents,
    sort_rows,
    table,
    generate_tokenizer_inputs,
)
from tests.support import make_df, physical_plan, rows, collect_tuples

DOCUMENT_ROWS = make_edge_case_documents() + generate_tokenizer_inputs(3000)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr("postflow.llm.words.BLOCK_BYTES", 100_000)
    monkeypatch.setattr("postflow.llm.packing.BLOCK_BYTES", 100_000)


def reference_token_ids(path, texts):
    inputs = [text or "" for text in texts]
    encodings = Tokenizer.from_file(str(path)).encode_batch_fast(
        inputs, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_integer_compaction_round_trips(numbers):
    assert restore_compacted(compact(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_on_edge_cases(spark, small_blocks, name):
    path = get_tokenizer_path(name)
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            DOCUMENT_ROWS,
            reference_token_ids(path, [text for _, text in DOCUMENT_ROWS]),
        )
    ]
    assert collect_tuples(count_tokens(table(spark, DOCUMENT_ROWS), path)) == sort_rows(
        expected
    )


def test_token_count_report_matches_reference(sample, corpus):
    documents = corpus("documents")
    encoded = reference_token_ids(
        get_tokenizer_path("word_bpe_49k.json"), [row["text"] for row in documents]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
        for row, ids in zip(documents, encoded)
    ]
    assert collect_tuples(
        reports.token_count_report(sample.spark, sample.path)
    ) == sort_rows(expected)


def test_encoding_matches_reference_and_round_trips(
    spark, small_blocks, ranks, library
):
    encoded_df = bpe.encode(table(spark, DOCUMENT_ROWS), ranks)
    expected = [
        (doc_id, as_bytes(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in DOCUMENT_ROWS
    ]
    assert collect_tuples(bpe.decode(encoded_df, ranks)) == sort_rows(expected)


def test_pretokenization_matches_reference_across_unicode_versions(
    spark, ranks, library
):
    """An apostrophe starts a new word only after a letter or a number."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 7)]
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[i::50])
        for i in range(50)
    ]
    expected = [
        (i, as_bytes(library.encode_ordinary(text))) for i, text in enumerate(texts)
    ]
    assert (
        collect_tuples(bpe.encode(table(spark, list(enumerate(texts))), ranks))
        == expected
    )


def test_decode_handles_edge_case_token_ids(spark, ranks):
    a, b = ranks[b"a"], ranks[b"b"]
    data = [(1, None), (2, b""), (3, as_bytes([a])[:3]), (4, as_bytes([a, 10**6]))]
    data += [(None, as_bytes([b, a]))] * 2
    encoded_df = make_df(spark, "token long, ids binary", data).selectExpr(
        "*", "0 AS decoded"
    )
    expected = [(None, b"ba"), (None, b"ba"), (1, b""), (2, b""), (3, None), (4, None)]
    assert collect_tuples(bpe.decode(encoded_df, ranks), "token", "decoded") == expected


def test_encoding_report_contains_token_and_text_digests(sample, corpus, library):
    expected = []
    for row in corpus("documents"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (as_bytes(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(
        reports.encoding_report(sample.spark, sample.path)
    ) == sort_rows(expected)


@pytest.mark.parametrize("content", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, ranks, byte_tokenizer, content):
    documents_df = table(spark, content)
    doc_ids = [doc_id for doc_id, _ in content]
    assert collect_tuples(count_tokens(documents_df, byte_tokenizer)) == [
        (doc_id, 0, 0) for doc_id in doc_ids
    ]
    decoded_df = bpe.decode(bpe.encode(documents_df, ranks), ranks)
    assert collect_tuples(decoded_df) == [(doc_id, b"", b"") for doc_id in doc_ids]
    pieces_df = pack_documents(documents_df, byte_tokenizer)
    assert collect_tuples(pieces_df, "doc_id", "ids") == [
        (doc_id, as_bytes([1])) for doc_id in doc_ids
    ]


@settings(deadline=None)
@given(st.integers(1, 10_000), st.integers(1, 3000), st.sampled_from([0, 0.05, 1]))
def test_piece_lengths_sum_to_total_and_fit_capacity(length, capacity, max_padding):
    sizes = list(iter_piece_lengths(length, capacity, max_padding))
    assert sum(sizes) == length and all(0 < size <= capacity for size in sizes)
    assert max_padding < 1 or len(sizes) == -(-length // capacity)


def sequence_sizes(pieces):
    """Return token counts per sequence, asserting pieces are contiguous and fit the size class."""
    sequences, sizes = defaultdict(list), []
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        ends = np.cumsum([piece["length"] for piece in sequence]).tolist()
        assert [piece["offset"] for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= 2048
        if size_class := sequence[0]["size_class"]:
            assert [2048 // piece["length"] for piece in sequence] == [
                size_class
            ] * size_class
            assert ends[-1] >= 0.95 * 2048
        sizes.append(ends[-1])
    return sizes


def test_packs_each_token_exactly_once_on_edge_cases(
    spark, small_blocks, byte_tokenizer
):
    pieces_df = pack_documents(table(spark, DOCUMENT_ROWS), byte_tokenizer)
    pieces, expected = rows(pieces_df), Counter()
    for (doc_id, _), ids in zip(
        DOCUMENT_ROWS,
        reference_token_ids(byte_tokenizer, [t for _, t in DOCUMENT_ROWS]),
    ):
        expected.update(
            (doc_id, len(ids) + 1, *indexed_token)
            for indexed_token in enumerate([*ids, 1])
        )
    assert expected == Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    assert sum(sequence_sizes(pieces)) == expected.total()


def test_packing_report_has_low_padding_and_no_shuffle(sample, corpus, byte_tokenizer):
    report_df = reports.packing_report(sample.spark, sample.path)
    documents = corpus("documents")
    encoded = reference_token_ids(byte_tokenizer, [row["text"] for row in documents])
    tokens_by_doc_id = {
        row["doc_id"]: [*ids, 1] for row, ids in zip(documents, encoded)
    }
    pieces = rows(report_df)
    for piece in pieces:
        ids = tokens_by_doc_id[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(as_bytes(ids))
    sizes = sequence_sizes(pieces)
    assert (
        sum(sizes)
        == sum(map(len, tokens_by_doc_id.values()))
        >= 0.99 * 2048 * len(sizes)
    )
    assert "Exchange" not in physical_plan(report_df)


def test_sequences_are_padded(spark, byte_tokenizer):
    documents_df = table(spark, [(1, "a b"), (2, "a b")]).coalesce(1)
    pieces_df = pack_documents(documents_df, byte_tokenizer, capacity=8, max_padding=1)
    ids = [*reference_token_ids(byte_tokenizer, ["a b"])[0], 1]
    expected = [(0, 6, [0, 3], as_bytes([*ids, *ids, 7, 7]))]
    assert (
        collect_tuples(build_padded_sequences(pieces_df, capacity=8, pad_id=7))
        == expected
    )


def test_power_of_two_length_sequence_is_not_padded(spark, byte_tokenizer):
    pieces_df = pack_documents(table(spark, [(1, "a b c")]), byte_tokenizer, capacity=8)
    ids = [*reference_token_ids(byte_tokenizer, ["a b c"])[0], 1]
    assert collect_tuples(
        build_padded_sequences(pieces_df, capacity=8), "n_tokens", "ids"
    ) == [(4, as_bytes(ids))]
