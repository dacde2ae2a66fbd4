"""Test token encoding and decoding against the ``sentencepiece`` library."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starsift.llm import queries, word_cache
from starsift.llm.piece_vocabulary import SPACE, PieceVocabulary
from starsift.llm.sentence_pieces import (
    PieceEncoder,
    decode,
    decode_documents,
    encode_documents,
)
from starsift.llm.tokenizer_files import PIECE_VOCABULARY, resolve_vocabulary_path
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import read_pandas


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(resolve_vocabulary_path(PIECE_VOCABULARY))


def load_reference_processor(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model_file)


def make_synthetic_unigram_model():
    """Return a serialized model with randomly scored short a/b/c pieces and no byte fallback."""

    def serialize_piece(piece, score, piece_type):
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + b"\x15"
            + struct.pack("<f", score)
        )
        return bytes([0x0A, len(fields) + 2]) + fields + bytes([0x18, piece_type])

    rng = random.Random(0)
    multi_char_pieces = [
        "".join(piece)
        for n in (1, 2, 3)
        for piece in product(SPACE + "abc", *["abc"] * n)
    ]
    pieces = [SPACE, *"abc", *rng.sample(multi_char_pieces, 70)]
    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(p, -rng.randint(8, 64) / 8, 1) for p in pieces
    )


def test_unigram_segmentation_matches_reference(tmp_path):
    (tmp_path / "unigram.model").write_bytes(make_synthetic_unigram_model())
    unigram = PieceVocabulary.load(tmp_path / "unigram.model")
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbbccc xé", k=n % 40)) for n in range(2000)]
    texts += ["".join(rng.choices("abc", k=70_000)), "a" * 999]
    ids = PieceEncoder(unigram).encode(pa.array(texts))
    assert ids.to_pylist() == load_reference_processor(unigram).encode(texts)
    assert decode(ids, unigram).to_pylist() == load_reference_processor(unigram).decode(
        ids.to_pylist()
    )


def test_bpe_encoding_matches_reference_even_when_cache_is_full(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 300_000)
    reference = load_reference_processor(vocabulary)
    rng = random.Random(2)
    encoder = PieceEncoder(vocabulary)
    pieces = [
        reference.id_to_piece(id_).replace(SPACE, " ")
        for id_ in range(259, len(reference))
    ]
    edge_cases = [
        char * n + suffix
        for char in " a-=.*0"
        for n in range(50)
        for suffix in ("", "the")
    ]
    edge_cases += [" " * 999, "x" * 100_001, "".join(rng.choices("ACGT", k=70_000))]
    for candidates in (pieces[:300], pieces[:3000], pieces):
        texts = edge_cases + [
            "".join(rng.choices(candidates, k=1 + n % 6)) for n in range(5000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_arbitrary_text_round_trips(vocabulary):
    encoder = PieceEncoder(vocabulary)
    reference = load_reference_processor(vocabulary)

    @settings(deadline=None)
    @given(st.lists(st.text().filter(lambda text: SPACE not in text), min_size=1))
    def assert_round_trip(texts):
        ids = encoder.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(reference.encode, texts))
        assert decode(ids, vocabulary).to_pylist() == texts

    assert_round_trip()


def test_decode_handles_null_empty_and_invalid_ids(vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids = pa.array(
        [None, [], [1, 2], [None], [10**6], [lead_byte_id]], pa.list_(pa.int32())
    )
    assert decode(ids, vocabulary).to_pylist() == ["", "", "", " ⁇ ", " ⁇ ", "�"]


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary):
    rows = [*make_edge_case_rows(), (1, f"a{SPACE}b"), (2, "a" * 5000)]
    reference = load_reference_processor(vocabulary)
    encoded_df = encode_documents(create_documents_df(spark, rows), vocabulary)
    expected = [
        (doc_id, reference.encode(text or ""), doc_id != 1) for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    expected_texts = [
        (doc_id, (text or "").replace(SPACE, " ")) for doc_id, text in rows
    ]
    assert sort_rows(decode_documents(encoded_df, vocabulary).collect()) == sort_rows(
        expected_texts
    )


def test_piece_ids_query_encodes_all_documents(spark, small_data, vocabulary):
    actual = (
        queries.piece_ids(spark, small_data).toArrow().sort_by("doc_id").to_pydict()
    )
    texts = read_pandas(small_data, "documents").sort_values("doc_id").text.tolist()
    assert actual["ids"] == load_reference_processor(vocabulary).encode(texts) and all(
        actual["round_trip"]
    )
    assert actual["n_tokens"] == list(map(len, actual["ids"]))
