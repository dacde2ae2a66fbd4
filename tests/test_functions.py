"""Tests for column expressions on hand-written values. The malformed strings are synthetic."""

import json
import time
import math
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from starsift.functions import decisions, numbers, sql_text, text
from tests.support import evaluate_column_function

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))


def assert_column_function_cases(spark, function, cases, data_type="string"):
    values = [value for value, _ in cases]
    assert list(
        zip(values, evaluate_column_function(spark, function, values, data_type))
    ) == list(cases)


def test_cleaning_collapses_all_unicode_whitespace(spark):
    zero_width_text = "a\N{ZERO WIDTH SPACE}b"
    cases = {
        f"{WHITE_SPACE}New{WHITE_SPACE}York{WHITE_SPACE}": "New York",
        zero_width_text: zero_width_text,
        WHITE_SPACE: "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    assert_column_function_cases(spark, text.clean_text, cases.items())
    assert_column_function_cases(
        spark, text.clean_code, [(" xv", "XV"), ("weiß", "WEISS"), (None, "UNKNOWN")]
    )


def test_caseless_key_matches_casefold_grouping(spark):
    cased_chars = [c for c in map(chr, range(sys.maxunicode)) if c.upper() != c.lower()]
    words = [
        *cased_chars,
        *(c.casefold() for c in cased_chars),
        "ΟΔΟΣ",
        "οδοσ",
        "οδος",
        "é",
    ]
    words.append(unicodedata.normalize("NFD", "é"))
    pairs = set(
        zip(
            evaluate_column_function(spark, text.caseless_key, words),
            map(str.casefold, words),
        )
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({folded for _, folded in pairs})
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text("ab ,\t\n\xa0\x1c"), min_size=100))
def test_split_list_matches_python(spark, lists):
    expected = [list(filter(None, map(str.strip, value.split(",")))) for value in lists]
    assert evaluate_column_function(spark, text.split_list, [*lists, None]) == [
        *expected,
        [],
    ]


def test_slug_expression_matches_slug_name(spark):
    cases = {
        "Tea & Toast": "tea_toast",
        "Homestyle (Modern)": "homestyle_modern",
        "_a_ b": "a__b",
    }
    cases |= {"Fêtes": "f_tes", "!!": ""}
    assert_column_function_cases(spark, text.slug, cases.items())
    assert {name: text.slug_name(name) for name in cases} == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 4.5\n": 4.5,
        "4.": 4.0,
        ".5": 0.5,
        "+33.1": 33.1,
        "1E2": 100.0,
        "-1": -1.0,
    }
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "5d",
        "12f",
        "4,5",
        "0x10",
        "1e999",
        "1 2",
        "٤",
    ]
    assert_column_function_cases(
        spark, numbers.parse_number, (valid | dict.fromkeys(invalid)).items()
    )


def test_parse_flag_accepts_only_known_values(spark):
    known = {"true": 1.0, " YES ": 1.0, "1": 1.0, "False": 0.0, "no\xa0": 0.0, "0": 0.0}
    unknown = ["None", "1.0", "u'yes'", "yes no", "", None]
    assert_column_function_cases(
        spark, numbers.parse_flag, (known | dict.fromkeys(unknown)).items()
    )


def test_clamp_preserves_null(spark):
    cases = [(-1.0, 0.0), (3.5, 3.5), (math.inf, 7.0), (None, None)]
    assert_column_function_cases(
        spark, lambda x: numbers.clamp(x, 0.0, 7.0), cases, "double"
    )


INVALID_JSON_OBJECT_LINES = [
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},null',
        '{"a":1}]',
        '{"a":1}}',
    ),
    *('[{"a":1}]', '"{}"', "null", "7", "", " ", None),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"other":"\\x"}',
    ),
    *('{"a":"x","m":{"k":tru},"b":1}', '{"m":3,"other":[1,}', '{"a":"cut'),
    *('{"a":"x"},null]}', '{"a":"x"},null],"z":[1', '{"a":1}],"items":[{"b":2}'),
    *('{"a":1},{"a":1}]}', '{}],"items":[{"a":"","seal":""},{"a":2}'),
]


def test_decision_thresholds_are_inclusive(spark):
    def classify(p):
        return struct(decisions.predicted_class(p), decisions.confidence_band(p))

    cases = [
        (0.44, (0, "unlikely")),
        (0.45, (0, "borderline")),
        (0.5, (1, "borderline")),
        (0.65, (1, "strong")),
        (math.nan, (None, None)),
        (None, (None, None)),
    ]
    assert_column_function_cases(spark, classify, cases, "double")


def test_threshold_label_is_zero_for_missing_rating(spark):
    cases = [(4.0, 1), (3.99, 0), (math.nan, 0), (None, 0)]
    assert_column_function_cases(
        spark, lambda stars: decisions.threshold_label(stars, 4.0), cases, "double"
    )


def test_cross_entropy_stays_finite(spark):
    log_odds = [800.0, -800.0, 0.0]
    losses = evaluate_column_function(
        spark, lambda z: decisions.cross_entropy(z, lit(0)), log_odds, "double"
    )
    assert losses == pytest.approx([800, 0, math.log(2)])


def test_sql_literals_round_trip(spark):
    strings = ["plain é", "it's", "\\", "${env:HOME}", "\n\0", "", None]
    doubles = [0.1, -1e-300, 5e-324, math.inf, None]
    literals = [
        *map(sql_text.text_literal, strings),
        *map(sql_text.number_literal, doubles),
    ]
    assert list(spark.range(1).selectExpr(*literals).first()) == [*strings, *doubles]
