"""Tests for parsing numbers from strings. The malformed inputs are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.functions.numbers import (
    is_finite,
    is_infinite,
    is_missing,
    parse_double,
    parse_integer,
)
from pricewright.support.frames import create_small_dataframe
from tests.helpers import assert_same_rows, to_tuples

NAN, INF = math.nan, math.inf

# (input text, expected double, expected integer, expected strict integer)
PARSE_CASES = [
    ("8", 8.0, 8, 8),
    (" +08\t", 8.0, 8, 8),
    ("8.0", 8.0, 8, None),
    ("8.", 8.0, 8, None),
    ("8.7", 8.7, 8, None),
    ("-8.7 ", -8.7, -8, None),
    (".98", 0.98, None, None),
    ("1.2e3", 1200.0, None, None),
    ("1E2", 100.0, None, None),
    ("1e999", INF, None, None),
    ("2147483647", 2147483647.0, 2147483647, 2147483647),
    ("-2147483648.9", -2147483648.9, -2147483648, None),
    ("2147483648", 2147483648.0, None, None),
    ("nan", NAN, None, None),
    ("\tNaN\r\n", NAN, None, None),
    ("+iNf", INF, None, None),
    ("-Infinity", -INF, None, None),
    *[
        (invalid, None, None, None)
        for invalid in [
            None,
            "",
            " ",
            "NA",
            "16GB",
            "$9",
            "2,6",
            '15.6"',
            "8.0.0",
            "8.x1",
            "1 0",
        ]
    ],
    *[
        (invalid, None, None, None)
        for invalid in [
            "\x018",
            "8\x00",
            "8\u00a0",
            "８",
            "1８1",
            "+",
            ".",
            "1e",
            "--8",
        ]
    ],
]


def parse_number_strings(spark, texts):
    text = F.col("text")
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return df.select(
        text, parse_double(text), parse_integer(text), parse_integer(text, strict=True)
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_parsing_is_independent_of_ansi_mode(spark):
    assert_same_rows(
        parse_number_strings(spark, [row[0] for row in PARSE_CASES]), PARSE_CASES
    )


def read_in_python(text):
    stripped = text.strip(" \t\n\r\v\f")
    double_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    )
    integer_match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", stripped)
    integer = (
        int(integer_match[1])
        if integer_match and -(2**31) <= int(integer_match[1]) < 2**31
        else None
    )
    return (
        text,
        float(stripped) if double_match else None,
        integer,
        None if "." in text else integer,
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(random=st.randoms(use_true_random=True))
def test_parsing_matches_python_reference_on_random_strings(spark, random):
    texts = [
        "".join(random.choices("0123456789019..+-eE ,\t\x01", k=random.randrange(9)))
        for _ in range(2000)
    ]
    assert_same_rows(parse_number_strings(spark, texts), map(read_in_python, texts))


def test_predicates_distinguish_missing_finite_and_infinite_values(spark):
    value_col = F.col("value")
    df = create_small_dataframe(
        spark, [(0.0,), (None,), (NAN,), (INF,), (-INF,)], "value double"
    )
    assert to_tuples(
        df.select(is_missing(value_col), is_finite(value_col), is_infinite(value_col))
    ) == [
        (False, True, False),
        (True, None, False),
        (True, False, False),
        (False, False, True),
        (False, False, True),
    ]
