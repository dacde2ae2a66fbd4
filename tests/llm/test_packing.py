"""Test sequence packing against a naive best-fit reference and the ``tokenizers`` library."""

import gc
import multiprocessing
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from starsift.llm.tokenizer_files import (
    BYTE_LEVEL_VOCABULARY,
    TextEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import read_pandas

EDGE_CASE_FRAGMENTS = [*"  \n\t\x1c\x85\xa0 　aé漢😀1'!", "'s", "word", "<|endoftext|>"]


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows):
    encode = load_reference_encoder(BYTE_LEVEL_VOCABULARY)
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        ends = sorted(range(len(ids), 0, -1024))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def megabytes_after_each_encoder(count):
    tokenizer_json = resolve_vocabulary_path(BYTE_LEVEL_VOCABULARY).read_text("utf-8")
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (10_000, 24), np.uint8
    )
    texts = pa.array([b" ".join(map(bytes, letters)).decode()])
    rss_mb = []
    for _ in range(count):
        TextEncoder(tokenizer_json).encode(texts)
        gc.collect()
        pa.default_memory_pool().release_unused()
        status = Path("/proc/self/status").read_text()
        rss_mb.append(int(re.search(r"RssAnon:\s+(\d+)", status)[1]) / 1024)
    return rss_mb


def assert_contiguous(pieces):
    pieces = pieces.sort_values("offset")
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends - pieces.length == pieces.offset).all() and ends.max() <= 1024


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    packer = BestFitPacker(12, max_open_bins)
    open_bins = {}
    n_bins = 0
    for length in lengths:
        candidate_bins = [
            bin_id
            for bin_id, used in reversed(open_bins.items())
            if used + length <= 12
        ]
        bin_id = max(candidate_bins, key=open_bins.get, default=n_bins)
        if not candidate_bins and length < 12 and len(open_bins) == max_open_bins:
            del open_bins[max(reversed(open_bins), key=open_bins.get)]
        offset = open_bins.pop(bin_id, 0)
        n_bins = n_bins + (not candidate_bins)
        if offset + length < 12:
            open_bins[bin_id] = offset + length
        assert (
            packer.place(length) == (bin_id, offset)
            and packer.n_open == len(open_bins) <= max_open_bins
        )


@pytest.mark.parametrize("name", [BYTE_LEVEL_VOCABULARY, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(resolve_vocabulary_path(name).read_text("utf-8"))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_encoders_do_not_leak_worker_memory():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        rss_mb = pool.apply(megabytes_after_each_encoder, [25])
    assert min(rss_mb[-5:]) - min(rss_mb[5:10]) < 25


@pytest.mark.usefixtures("as_if_large")
def test_packing_preserves_tokens_for_edge_cases_and_boundary_lengths(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, " a" * n) for n in (1022, 1023, 1024, 2047, 2048)),
    ]
    pieces_df = split_documents(
        create_documents_df(spark, rows), resolve_vocabulary_path(BYTE_LEVEL_VOCABULARY)
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "-1 AS offset"), open_bins=4, pieces_per_packer=99
    )
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected_pieces(rows))
    assert_contiguous(packed_df.toPandas())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_packed_pieces_query_keeps_padding_within_one_percent(spark, medium_data):
    rows = read_pandas(medium_data, "documents")[["doc_id", "text"]].to_numpy().tolist()
    actual = queries.packed_pieces(spark, medium_data).toPandas()
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows)]
    assert sort_rows(actual.iloc[:, :5].to_numpy().tolist()) == sort_rows(expected)
    assert_contiguous(actual)
    assert actual.sequence_id.nunique() <= 1.01 * actual.length.sum() / 1024
