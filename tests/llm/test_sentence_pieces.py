"""Tests for SentencePiece sampling: segmentation distribution, seeding and round trips."""

import math
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.errors import ModelError
from shelfcast.llm import queries
from shelfcast.llm.arrays import flatten_strings, mix_hash64
from shelfcast.llm.piece_lattice import Lattice
from shelfcast.llm.sentence_pieces import Vocabulary, decode, encode
from tests.llm.corpora import create_df, sort_rows, random_text, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\r\n\tand\0 ",
    "\N{LOWER ONE EIGHTH BLOCK}a \N{LOWER ONE EIGHTH BLOCK}",
    "<s> <0x41> </s>",
    "ﬁ① 😀 日本語 𓀀 e\N{COMBINING ACUTE ACCENT}",
    "a" * 20_000,
    random_text(1, 300_000),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_piece_vocabulary(spark)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary.pieces, 0.1 * vocabulary.log_chances, vocabulary.byte_ids)


def sample_token_ids(lattice, texts):
    seeds = mix_hash64(np.arange(len(texts), dtype=np.uint64))
    ids, offsets = lattice.sample(*flatten_strings(pa.array(texts, pa.string())), seeds)
    return [tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])]


def test_sampled_segmentations_match_exact_distribution(vocabulary, lattice):
    piece_to_id = {piece: piece_id for piece_id, piece in vocabulary.pieces.items()}

    def list_segmentations(data):
        prefixes = [
            data[:end] for end in range(1, len(data) + 1) if data[:end] in piece_to_id
        ]
        results = [
            (piece_to_id[p], *tail)
            for p in prefixes
            for tail in list_segmentations(data[len(p) :])
        ]
        return results if data else [()]

    text, n_samples = " thé inn", 100_000
    segmentations = list_segmentations(text.encode())
    weights = {
        ids: math.exp(lattice.log_weights[list(ids)].sum()) for ids in segmentations
    }
    sample_counts = Counter(sample_token_ids(lattice, [text] * n_samples))
    assert len(weights) > 20 and sample_counts.keys() == weights.keys()
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(sample_counts[segmentation] - expected) < 4 * math.sqrt(expected)


def build_unigram_model_file(probabilities):
    """Build a synthetic unigram model, serialized in the protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    byte_fallback = b"\x98\x02\x01"
    no_dummy_prefix = b"\x18\x00"
    pieces = [
        encode_piece("<unk>", unknown_type),
        *[encode_piece(f"<0x{value:02X}>", byte_type) for value in range(256)],
    ]
    pieces += [
        encode_piece(text, normal_type, math.log(prob))
        for text, prob in probabilities.items()
    ]
    return (
        b"".join(pieces)
        + encode_field(2, byte_fallback)
        + encode_field(3, no_dummy_prefix)
    )


def test_unigram_sampling_follows_model_probabilities(spark):
    unigram_vocabulary = Vocabulary(
        build_unigram_model_file({"a": 0.5, "b": 0.4, "ab": 0.1})
    )
    n_samples = 6000
    docs_df = create_df(spark, [(doc_id, "ab") for doc_id in range(n_samples)])
    actual = encode(docs_df, unigram_vocabulary, smoothing=1).collect()
    assert all(row.lossless for row in actual)
    single_piece_rate = sum(row.n_pieces == 1 for row in actual) / n_samples
    assert single_piece_rate == pytest.approx(0.1 / (0.1 + 0.5 * 0.4), abs=0.025)


@given(st.lists(st.text() | st.text(" aeinthé\n"), max_size=5))
@settings(deadline=None, database=None)
def test_sampled_pieces_reconstruct_any_text(vocabulary, lattice, texts):
    for text, ids in zip(texts, sample_token_ids(lattice, texts), strict=True):
        assert (
            b"".join(
                vocabulary.spellings[piece_id].as_py() for piece_id in ids
            ).decode()
            == text
        )


def test_round_trip_with_decode_and_sentencepiece_library(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, random_text(2, 50)),
        (50, random_text(2, 50)),
    ]
    encoded_df = encode(create_df(spark, rows), vocabulary)
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == sort_rows(rows)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file)
    actual = encoded_df.collect()
    for doc_id, ids, n_pieces, lossless in actual:
        assert lossless and n_pieces == len(ids or [])
        assert processor.decode(ids or []) == (dict(rows)[doc_id] or "")
    assert len({tuple(row.piece_ids) for row in actual if row.doc_id == 50}) == 1


def test_sampling_depends_on_doc_id_and_seed_but_not_other_rows(spark, vocabulary):
    rows = [(doc_id, random_text(1, 200)) for doc_id in range(10)]
    other_rows = [(doc_id, random_text(doc_id, 99)) for doc_id in range(10, 30)]

    def collect_piece_ids(docs_df, seed=0):
        encoded_rows = (
            encode(docs_df, vocabulary, seed=seed).filter("doc_id < 10").collect()
        )
        return {row.doc_id: tuple(row.piece_ids) for row in encoded_rows}

    baseline = collect_piece_ids(create_df(spark, rows))
    assert baseline == collect_piece_ids(
        create_df(spark, other_rows + rows[::-1], partitions=1)
    )
    assert (
        len(
            {
                *baseline.values(),
                *collect_piece_ids(create_df(spark, rows), seed=1).values(),
            }
        )
        == 20
    )


def test_invalid_id_sequences_decode_to_null(spark, vocabulary):
    letter_id = vocabulary.byte_ids[ord("a")]
    utf8_lead_byte_id = vocabulary.byte_ids[0xC3]
    id_sequences = [
        [1, letter_id, 2],
        [-1],
        [10**6],
        [letter_id, None],
        [utf8_lead_byte_id],
    ]
    encoded_df = create_df(
        spark, list(enumerate(id_sequences)), "doc_id long, piece_ids array<int>"
    )
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == [
        (0, "a"),
        *[(ix, None) for ix in range(1, 5)],
    ]


def test_empty_input_returns_no_rows_and_invalid_model_raises(spark, vocabulary):
    assert decode(encode(create_df(spark, []), vocabulary), vocabulary).collect() == []
    with pytest.raises(ModelError):
        Vocabulary(b"not a model")


def test_query_output_decodes_to_source_documents(spark, sample_shop, vocabulary):
    decoded_df = decode(queries.sentencepiece_encoding(spark, sample_shop), vocabulary)
    docs_df = queries.table(spark, sample_shop, "documents")
    assert collect_sorted_tuples(decoded_df) == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )
