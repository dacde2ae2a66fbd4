"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The base rules run on the raw text first. Each text is then deobfuscated and scanned again, and
those matches are mapped back to source offsets. Offsets are in code points and end-exclusive.
Detection and redaction do not require a shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from starsift.llm.disguises import OBFUSCATION_PATTERN, DeobfuscatedText
from starsift.llm.documents import (
    doc_id,
    map_slices,
    select_and_rebalance,
    sanitized_text,
)
from starsift.llm.texts import iter_slice_ranges

PII_KINDS = ("email", "ip", "card", "phone")

_PREFILTER_PATTERN = f"[0-9@]|{OBFUSCATION_PATTERN}"
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


class Span(NamedTuple):
    """A PII match. ``base`` is true if the base rules matched it in the raw text."""

    kind: str
    start: int
    end: int
    base: bool


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, ordered by kind and then start offset.

    A null or empty text has no spans.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict:
        spans = [
            find_pii_spans(text) if text else []
            for text in _prefilter_texts(batch["text"])
        ]
        return {"doc_id": batch["doc_id"], "spans": spans}

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, base: boolean>>"
    return map_slices(
        select_and_rebalance(docs, doc_id(), sanitized_text()), detect_batch, schema
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Return all rows, with each PII match replaced by a placeholder such as ``<EMAIL>``.

    Null texts stay null. If there is an ``n_chars`` column, it is updated for redacted rows.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        chunks = (
            _prefilter_texts(texts[row_range]) for row_range in iter_slice_ranges(texts)
        )
        redacted = ([text and _redact_text(text) for text in chunk] for chunk in chunks)
        return pa.chunked_array(redacted, "string").combine_chunks()

    # The UDF returns null for unchanged texts to avoid sending them back to the JVM.
    rows = docs.select(
        struct("*").alias("row"), redact(sanitized_text()).alias("redacted")
    )
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    old_cols = {name: col("row")[name] for name in docs.columns}
    new_cols = {
        name: coalesce(update, old_cols[name])
        for name, update in updates.items()
        if name in old_cols
    }
    return rows.select(
        *(column.alias(name) for name, column in (old_cols | new_cols).items())
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return the base spans, plus any extra matches not covered by a span of the same kind."""
    base_spans = [Span(*match, True) for match in _matches(text, BASE_RULES)]
    deobfuscated = DeobfuscatedText.of(text)
    rules = STRICT_RULES if deobfuscated.text == text else BASE_RULES + STRICT_RULES
    candidates = {
        (kind, *deobfuscated.to_source(*span))
        for kind, *span in _matches(deobfuscated.text, rules)
    }

    spans = []
    for kind in PII_KINDS:
        kind_spans = [span for span in base_spans if span.kind == kind]
        extra_spans, max_end = [], 0
        for start, end in sorted(
            (s[1:] for s in candidates if s[0] == kind), key=_span_sort_key
        ):
            insert_idx = bisect_right(kind_spans, start, key=lambda span: span.start)
            if end > max(max_end, kind_spans[insert_idx - 1].end if insert_idx else 0):
                extra_spans.append(Span(kind, start, end, False))
                max_end = end
        spans += sorted(kind_spans + extra_spans)
    return spans


def _span_sort_key(span: tuple[int, int]) -> tuple[int, int]:
    return span[0], -span[1]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, substituting None for those that cannot match any rule."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact_text(text: str) -> str | None:
    """Replace each group of overlapping spans with a placeholder; return None if there is no PII."""
    parts, cursor = [], 0
    for span in sorted(
        find_pii_spans(text), key=lambda span: _span_sort_key(span[1:3])
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


Rule = tuple[str, re.Pattern[str], Callable[[str], bool]]

# Matches are leftmost and non-overlapping. One that fails validation is dropped without trying a
# shorter match. The lookbehind after the first digit anchors a match to the start of a number,
# which keeps the scan linear on long runs of digits.
BASE_RULES: tuple[Rule, ...] = (
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)

# Common formats, to catch numbers that the base rules miss by greedily matching an adjacent number.
STRICT_RULES: tuple[Rule, ...] = (
    (
        "card",
        re.compile(r"[2-6](?<!\w.)[0-9]{3}([ .-]?)[0-9]{4}(?:\1[0-9]{4}){2}\b"),
        _is_card,
    ),
    (
        "phone",
        re.compile(r"\+[0-9]{1,3} ?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}\b"),
        _is_phone,
    ),
)


def _matches(text: str, rules: tuple[Rule, ...]) -> Iterator[tuple[str, int, int]]:
    yield from _find_email_addresses(text)
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_addresses(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails in linear time by matching each domain and scanning back over the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
