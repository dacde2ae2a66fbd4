"""Test plain and obfuscated PII detection and redaction. All addresses and numbers are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.pii import PII_KINDS, find_pii, redact_pii, find_pii_spans
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import read_pandas

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

EDGE_CASE_FRAGMENTS = [
    *"@@..+-_ (aé😀0²",
    "b.c",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "1111",
]

OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo dot lee AT mail dot example DOT com"),
    ("email", "jo(at)example.org"),
    ("email", "jo.81 at example.org"),
    ("email", "jo @ example.org"),
    ("email", "jо＠exаmple。org"),
    ("email", "jo@exam​ple.org"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 one-one-one-one 1111"),
    ("card", "４１１１ １１１１ ١١١١ 1111"),
    ("phone", "plus one five five five, zero one zero, zero one nine nine"),
    ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
]
NON_PII_TEXTS = [
    "Meet at noon at the dot com fair, or see the notes at example.org.",
    "One or two of the three, un chat, version 1.2.3 and 999.1.1.1",
    "Order 4111 1111 1111 1112 costs +1.50 — “really”",
    "Это обычный текст, и ничего больше.",
]


def is_valid(kind, match):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_pii_spans(text) if span.base
    ] == expected_pii_spans(text)


def test_obfuscated_pii_spans_use_original_text_offsets(spark):
    texts = [
        f"Grüße 😀 ﬁrst: {obfuscated}; and so on"
        for _, obfuscated in OBFUSCATED_PII_CASES
    ] + NON_PII_TEXTS
    spans_by_doc = dict(
        find_pii(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    extracted = [
        [(s.kind, text[s.start : s.end]) for s in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert extracted == [[case] for case in OBFUSCATED_PII_CASES] + [[]] * len(
        NON_PII_TEXTS
    )


def test_adjacent_numbers_are_detected_in_addition_to_base_spans():
    spans = find_pii_spans("+1 (555) 555-0100 4111111111111111 jo@example.org")
    assert spans == [
        ("email", 35, 49, True),
        ("card", 18, 34, False),
        ("phone", 0, 17, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "a@b.c ", "one ", " at a", "а"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_redaction_updates_text_and_length_only_for_rows_with_pii(spark):
    pii_row = (
        1,
        "Write jo [at] example.org, or 192.0.2.1@example.org, on +1 555 555 0100.",
    )
    docs_df = create_documents_df(spark, [*make_edge_case_rows(), pii_row, pii_row])
    expected_df = create_documents_df(
        spark,
        [*make_edge_case_rows(), *[(1, "Write <EMAIL>, or <EMAIL>, on <PHONE>.")] * 2],
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert sort_rows(redacted_df.collect()) == sort_rows(expected_df.collect())
    assert find_pii(docs_df).where("size(spans) = 0").count() == len(
        make_edge_case_rows()
    )


def test_personal_data_query_counts_and_hashes_base_spans(spark, medium_data):
    texts = read_pandas(medium_data, "documents").set_index("doc_id").text
    actual = queries.personal_data(spark, medium_data).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = [
            ":".join(map(str, span)) for span in expected_pii_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_KINDS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
