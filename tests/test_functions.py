import ast
import math

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelwise.functions import numeric, text
from tests import support


def evaluate(spark, column_fn, values, data_type):
    df = support.make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_rounding_uses_exact_binary_value(session):
    assert evaluate(session, numeric.nearest_tenth, [4.25, 4.35, 4.45], "double") == [
        4.2,
        4.3,
        4.5,
    ]


def test_rounding_matches_python_at_and_near_ties(session):
    ties = [
        base + n / 20
        for base in (0, 2**30, 2**47, 2**48, 2**49)
        for n in range(-201, 201, 2)
    ]
    values = [
        math.nextafter(tie, toward)
        for tie in ties
        for toward in (-math.inf, tie, math.inf)
    ]
    rounded = evaluate(session, numeric.nearest_tenth, values, "double")
    assert rounded == [round(value, 1) for value in values]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=20, max_size=200))
def test_rounding_matches_python_for_any_double(session, values):
    rounded = evaluate(session, numeric.nearest_tenth, values, "double")
    assert rounded == [round(value, 1) for value in values]


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0xD800)))
    assert text.WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", characters))


def test_trimming_preserves_inner_whitespace(session):
    values = [f"{text.WHITE_SPACE}a \xa0b{text.WHITE_SPACE}", "à", " ", None]
    assert evaluate(session, text.trimmed, values, "string") == [
        "a \xa0b",
        "à",
        "",
        None,
    ]


def test_python_literals_round_trip(session):
    values = [
        "Heist",
        "",
        "Kids'",
        'Say "Hi"',
        "'\"",
        "a\\b",
        "a\tb\xa0c\r\0",
        "Épopée 🎞",
    ]
    literals = evaluate(session, text.python_literal, values, "string")
    assert literals == [repr(value) for value in values]
    assert list(map(ast.literal_eval, literals)) == values
