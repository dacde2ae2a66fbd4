"""Test the suffix index against a naive suffix sort and substring dedup against window counts."""

import hashlib
import io
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.bwt import END_MARKER, CollectionIndex
from starsift.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_pandas


def expected_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(text[offset : offset + min_length])
            for offset in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for offset in (
            offset
            for offset, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[offset : offset + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_reference(spark, rows, min_length, **options):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_duplicate_substrings(
            create_documents_df(spark, rows), min_length, **options
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_substring_dedup(rows, min_length))


@settings(deadline=None)
@given(
    strings=st.lists(st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=6),
    block_entries=st.integers(1, 40),
)
def test_index_matches_naive_suffix_sort(strings, block_entries):
    index = CollectionIndex.build(
        [np.uint8(s) for s in strings], io.BytesIO, block_entries
    )
    suffixes = sorted(
        (s[offset:], string_id, offset)
        for string_id, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    lcp = [0, *(len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)), 0]
    assert index.bwt.tolist() == [
        strings[string_id][offset - 1] if offset else END_MARKER
        for _, string_id, offset in suffixes
    ]
    assert index.lcp.tolist() == lcp[:-1]
    match_lengths = index.longest_matches()
    for rank, (suffix, string_id, offset) in enumerate(suffixes):
        assert not suffix or match_lengths[string_id, offset] == max(
            lcp[rank : rank + 2]
        )


@pytest.mark.usefixtures("as_if_large")
def test_dedup_handles_edge_cases_boundary_lengths_and_skewed_groups(spark):
    at_threshold, below_threshold, self_repeated, frequent = (
        generate_text(n, 150).encode("ascii", "ignore").decode() for n in range(4)
    )
    rows = [
        *make_edge_case_rows(),
        (1, "<" + dict(make_edge_case_rows())[-7][700_000:701_000] + ">"),
    ]
    rows += [
        (2, f"a{at_threshold[:400]}b"),
        (3, at_threshold[:400]),
        (4, f"c{below_threshold[:399]}d"),
        (5, below_threshold[:399]),
    ]
    rows += [
        (6, below_threshold[399:]),
        (7, f"{self_repeated}|{self_repeated[100:600]}|"),
        (8, "z" * 401),
        (9, "y" * 400),
    ]
    rows += [(10, "ab" * 900), (11, f"é{'x' * 399}"), (12, f"ĩ{'x' * 399}")]
    rows += [
        (n, f"{generate_text(n, 30)} {frequent} {generate_text(-n, 30)}")
        for n in range(100, 160)
    ]
    assert_dedup_matches_reference(spark, rows, 400, max_group_pieces=4)


def test_dedup_handles_small_alphabet_with_frequent_repeats(spark):
    rng = np.random.default_rng(0)
    assert_dedup_matches_reference(
        spark, [(n, "".join(rng.choice(["a", "b"], 4 * n))) for n in range(60)], 17
    )


def test_repeated_passages_query_matches_reference(spark, small_data):
    rows = read_pandas(small_data, "documents")[["doc_id", "text"]].to_numpy().tolist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in expected_substring_dedup(rows, 400)
    ]
    actual = queries.repeated_passages(spark, small_data).collect()
    assert sort_rows(actual) == sort_rows(expected)
