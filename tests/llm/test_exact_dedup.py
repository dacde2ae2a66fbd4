"""Test exact deduplication against a reference that groups by the full text."""

from collections import defaultdict

import pytest

from starsift.llm import queries, queries_sql
from starsift.llm.exact_dedup import (
    BASE,
    MODULUS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, run_sql


def expected_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark):
    text = generate_text(1, 40)
    lowercase_bytes = text.encode().lower()
    expected_hash = (
        sum(
            byte * pow(BASE, position, MODULUS)
            for position, byte in enumerate(lowercase_bytes)
        )
        % MODULUS
    )
    for chunk_bytes in (7, len(lowercase_bytes), 10_000):
        (row,) = compute_fingerprints(
            create_documents_df(spark, [(1, text)]), chunk_bytes=chunk_bytes
        ).collect()
        assert tuple(row.fingerprint) == (len(lowercase_bytes), expected_hash)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_mixed_case_and_hot_key(spark):
    long_text = dict(make_edge_case_rows())[-7]
    rows = [
        *make_edge_case_rows(),
        (1, long_text.replace("k", "K")),
        (2, long_text[:-1] + "!"),
        (3, "É"),
        (4, "é"),
    ]
    rows += [
        (5, "a\0"),
        (6, "a"),
        *((100 + n, "Hot" if n % 2 else "hOT") for n in range(300)),
    ]
    actual = find_exact_duplicates(create_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(expected_exact_duplicates(rows))


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = [(n, f"{n % 40:06b}".replace("1", "aA"[n % 3 == 0])) for n in range(90)]
    rows.append(rows[7])
    actual = find_exact_duplicates(
        create_documents_df(spark, rows), chunk_bytes=2, modulus=3
    ).collect()
    assert sort_rows(actual) == sort_rows(expected_exact_duplicates(rows))


def test_query_matches_sql_reference(spark, medium_data):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, medium_data)
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)
