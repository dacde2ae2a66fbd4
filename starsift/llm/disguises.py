"""Deobfuscation of identifiers in text, with character offsets tracked back to the source.

A transducer rewrites the matches of one pattern and records an alignment of its output with its
input. Applying the alignments in reverse maps a span of the deobfuscated text to a source span.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Cyrillic and Greek letters, dots and dashes, paired by position with their ASCII lookalikes.
CONFUSABLES = (
    "асеһіјкорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΗΙΚΜΝΟΡΤΧΥΖ。·•‐‑‒–—−",
    "acehijkopqswxyABCEHIJKMOPSTXYaikvopuABEHIKMNOPTXYZ...------",
)

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punkt|punto"

_CONFUSABLE_TO_ASCII = str.maketrans(*CONFUSABLES)
_WORD_TO_DIGIT = {
    word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words.split())
}
_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_DIGIT)
_NUMBER_PATTERN = rf"(?:\b(?:{_DIGIT_WORD_PATTERN})\b|(?<![0-9])[0-9]++)"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_DOT_PATTERN = rf"(?: ?{_OPEN} ?(?:{DOT_WORDS}|point|\.) ?{_CLOSE} ?| (?:{DOT_WORDS}) )"
_DOMAIN_LABEL_PATTERN = r"[a-z0-9-]{1,63}+"

# RE2 prefilter: text with no digit or at sign can contain an identifier only if it matches.
OBFUSCATION_PATTERN = (
    rf"[^\x00-\x7F\xC0-\xFF]|(?i:{_OPEN} ?(?:{AT_WORDS}|{DOT_WORDS}|point|\.)| (?:{DOT_WORDS}) "
    rf"|(?:{_DIGIT_WORD_PATTERN})[ ,.-]+(?:{_DIGIT_WORD_PATTERN}))"
)


@dataclass(frozen=True)
class Alignment:
    """A transducer's edits, as paired output (``written``) and input (``read``) spans."""

    written: list[tuple[int, int]]
    read: list[tuple[int, int]]

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span to the smallest input span that produced it."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self.written, offset, key=lambda span: span[0]) - 1
        if edit_index >= 0:
            if offset < self.written[edit_index][1]:
                return self.read[edit_index]
            offset += self.read[edit_index][1] - self.written[edit_index][1]
        return offset, offset + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites matches of ``pattern``, optionally restricted to regions that match ``within``."""

    pattern: re.Pattern[str]
    rewrite: Callable[[str], str]
    within: re.Pattern[str] | None = None

    def __call__(self, text: str) -> tuple[str, Alignment]:
        parts = []
        output_spans = []
        input_spans = []
        cursor = 0
        shift = 0
        for match in self._matches(text):
            (start, end), replacement = match.span(), self.rewrite(match[0])
            if replacement != match[0]:
                parts += [text[cursor:start], replacement]
                output_spans.append((start + shift, start + shift + len(replacement)))
                input_spans.append((start, end))
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return "".join(parts) + text[cursor:], Alignment(output_spans, input_spans)

    def _matches(self, text: str) -> list[re.Match[str]]:
        if self.within is None:
            return list(self.pattern.finditer(text))
        regions = (region.span() for region in self.within.finditer(text))
        return [
            match
            for region in regions
            for match in self.pattern.finditer(text, *region)
        ]


def _normalize_character(character: str) -> str:
    """Convert a character to its ASCII equivalent, if any, and drop invisible format characters."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character).translate(
        _CONFUSABLE_TO_ASCII
    )
    return normalized if normalized.isascii() else character


def _normalize_number_part(part: str) -> str:
    word = part.lower().rstrip(" ,-")
    return "+" if word == "plus" else _WORD_TO_DIGIT.get(word, part)


HOMOGLYPHS = Transducer(re.compile(r"[^\x00-\x7F\xC0-\xFF぀-퟿]"), _normalize_character)

# Convert a digit word only next to another digit: alone, "one" and "un" are ordinary words.
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"\bplus |\b(?:{_DIGIT_WORD_PATTERN})\b(?:[ ,-]+(?=(?:{_DIGIT_WORD_PATTERN})\b))?",
        re.IGNORECASE,
    ),
    _normalize_number_part,
    re.compile(
        rf"(?:\bplus )?{_NUMBER_PATTERN}(?:(?:{_DOT_PATTERN}|[ ,.()-]{{1,3}}){_NUMBER_PATTERN})++",
        re.IGNORECASE,
    ),
)

# A bare "at" is also an ordinary word. Convert it only before an obfuscated dot, or between a
# likely account name and a host name.
AT_SIGNS = Transducer(
    re.compile(
        rf" ?{_OPEN} ?(?:{AT_WORDS}|@) ?{_CLOSE} ?"
        rf"| (?:{AT_WORDS}|@) (?!the |an? )(?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}[a-z])"
        rf"| (?:@|(?<=[a-z][0-9] )at|(?<=[a-z._][0-9]{{2}} )at) "
        rf"(?=(?:{_DOMAIN_LABEL_PATTERN}\.){{1,5}}[a-z]{{2,24}}+(?![\w@]))",
        re.IGNORECASE,
    ),
    lambda _: "@",
)

DOTS = Transducer(
    re.compile(rf"{_DOT_PATTERN}(?=[a-z0-9])", re.IGNORECASE), lambda _: "."
)

TRANSDUCERS = (HOMOGLYPHS, SPELLED_DIGITS, AT_SIGNS, DOTS)


@dataclass(frozen=True)
class DeobfuscatedText:
    """Deobfuscated text and the alignments that map it back to the source."""

    text: str
    alignments: list[Alignment]

    @classmethod
    def of(cls, text: str) -> DeobfuscatedText:
        """Apply all transducers to the text in order."""
        alignments = []
        for transducer in TRANSDUCERS:
            text, alignment = transducer(text)
            alignments.append(alignment)
        return cls(text, alignments)

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text back to its source span."""
        for alignment in reversed(self.alignments):
            start, end = alignment.to_source(start, end)
        return start, end
