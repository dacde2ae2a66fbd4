"""Tidying, case folding and splitting of free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "Unknown"

# Unicode white space plus the separators U+001C to U+001F, as the inside of a regex class.
# Java matches single characters several times faster than ranges.
WHITESPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
PADDING = f"[{WHITESPACE}]*+"

_WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_TRIMMED_ITEM_PATTERN = f"[^,{WHITESPACE}](?:[^,]*[^,{WHITESPACE}])?"
_NON_SLUG_PATTERN = "[^a-z0-9_]+"
_DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"


def is_blank(text: Column) -> Column:
    """True for null, empty and white-space-only text."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE}]")


def trim_whitespace(text: Column) -> Column:
    """Remove white space of any kind from both ends; ``trim`` removes only plain spaces."""
    return btrim(text, lit(_WHITESPACE_CHARACTERS))


def clean_text(text: Column) -> Column:
    """Collapse and trim white space; null or blank text becomes ``Unknown``."""
    collapsed = trim(regexp_replace(text, f"[{WHITESPACE}]+", " "))
    return when(is_blank(text), UNKNOWN).otherwise(collapsed)


def clean_code(text: Column) -> Column:
    """``clean_text`` in upper case, so a missing code is ``UNKNOWN``."""
    return upper(clean_text(text))


def caseless_key(cleaned: Column) -> Column:
    """A key that two cleaned texts share exactly when they are equal under full case folding.

    Lower-casing and then upper-casing merges the same letters as folding does, except that it
    also merges the dotless i with ``i``. A tab, which cleaned text never holds, stands in for it.
    """
    return upper(translate(lower(cleaned), _DOTLESS_I, "\t"))


def split_list(text: Column) -> Column:
    """The trimmed, non-empty pieces of a comma-separated list, in order; null has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TRIMMED_ITEM_PATTERN), 0)


def slug(text: Column) -> Column:
    """Text as it appears in a column name: ``Tea & Toast`` gives ``tea_toast``."""
    return btrim(regexp_replace(lower(text), _NON_SLUG_PATTERN, "_"), lit("_"))


def slug_name(name: str) -> str:
    """``slug`` for a name that is known while the plan is built."""
    return "_".join(re.split(_NON_SLUG_PATTERN, name.lower())).strip("_")
