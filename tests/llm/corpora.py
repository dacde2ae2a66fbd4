"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vos", "é", "an", "dri", "ßo", "pel", "u"]
SHORT_WORDS = ["the", "of", "and", "to", "in", "a", "is"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row kept score spans redacted length ids size digest held_out fingerprint sequence_id "
    "text_sha256 _word _salt odd.name"
).split()


def words(seed, count):
    """Generate synthetic words, about a third of which are short stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(seed, count):
    """Generate ``count`` words of synthetic text in eight-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, count, 8)
    )


def make_edge_case_rows():
    """Return rows covering null, empty and very long texts, null or reused IDs, and duplicates."""
    duplicate_row = (-3, generate_text("twice", 120))
    return [
        (-1, None),
        (-2, ""),
        duplicate_row,
        duplicate_row,
        (-4, " \t\r\n"),
        (None, None),
        (None, generate_text("nameless", 90)),
        (-5, generate_text("first use", 70)),
        (-5, generate_text("second use", 70)),
        (-6, "Ünï\0code 😀 漢字 <|endoftext|> </s>"),
        (-7, generate_text("huge", 170_000)),
        (-8, "".join(words("unspaced", 3000))),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from (ID, text) pairs, with a null column and conflicting column names."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars", *extra_columns
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
