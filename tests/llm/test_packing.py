import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, sort_rows, edge_case_documents, prose
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    CapacityTree,
    pack,
    build_sequences,
    tokenize_into_pieces,
)
from tillhouse.llm.vocabularies import TextEncoder, text_encoder, vocabulary_file

VOCABULARY = vocabulary_file(queries.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *"aAbsSéÉΣİ'.,!1 \n\t\x0b\x1c\x85\xa0́ <|",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


def encode_with_eos(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def assert_valid_packing(plan, rows):
    """Assert that each token is in exactly one piece and no sequence has gaps or is too long."""
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(encode_with_eos(text), "<u4")
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert sort_rows(piece[:5] for piece in plan) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(plan, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(n_tokens <= 2048 for n_tokens in sequence_lengths.values())
    return sequence_lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=40))
def test_capacity_tree_uses_first_fit_placement(sizes):
    tree = CapacityTree(len(sizes), 10)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 10)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_capacity_tree_rejects_oversized_item():
    with pytest.raises(ValueError, match="room for 11"):
        CapacityTree(4, 10).place(11)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    actual = text_encoder(VOCABULARY).encode(pa.array(texts)).to_pylist()
    assert actual == [encode_with_eos(text)[:-1] for text in texts]


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_is_full(name):
    encoder = TextEncoder(vocabulary_file(name), remembered_words=20)
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    for text in (f"{prose(seed % 3, 30)}  A.\n" for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_pack_uses_first_fit_decreasing(spark):
    rows = [
        (i, "a " * (n_tokens - 1)) for i, n_tokens in enumerate([2, 7, 3, 5, 3, 14])
    ]
    packed_df = pack(
        tokenize_into_pieces(documents(spark, rows), VOCABULARY, sequence_length=10), 10
    )
    assert sorted(
        packed_df.select("sequence_id", "offset", "doc_id", "start", "length").collect()
    ) == [
        (0, 0, 5, 0, 10),
        (1, 0, 1, 0, 7),
        (1, 7, 2, 0, 3),
        (2, 0, 3, 0, 5),
        (2, 5, 5, 10, 4),
        (3, 0, 4, 0, 3),
        (3, 3, 0, 0, 2),
    ]


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    texts = ["a b c d e f g h", "i j k l m n o", "p"]
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)), VOCABULARY, sequence_length=12
    )
    first, second = sorted(
        build_sequences(pack(pieces_df, 12), 12, pad_id=300).collect()
    )
    assert (first.n_tokens, first.piece_lengths) == (11, [9, 2])
    assert np.frombuffer(first.ids, "<u4").tolist() == [
        *encode_with_eos(texts[0]),
        *encode_with_eos(texts[2]),
        300,
    ]
    assert np.frombuffer(second.ids, "<u4").tolist() == encode_with_eos(texts[1])


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, [(None, "same")] * 600), VOCABULARY, group_docs=50
    )
    assert max(Counter(piece.group for piece in pieces_df.collect()).values()) < 100


@pytest.mark.parametrize(
    "rows", [edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_handles_edge_case_rows_and_empty_tables(spark, rows):
    assert_valid_packing(queries.packing_plan(documents(spark, rows)).collect(), rows)


def test_query_packs_sample_data_with_little_padding(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sequence_lengths = assert_valid_packing(
        queries.sequence_packing(spark, sample_dir).collect(), docs
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
