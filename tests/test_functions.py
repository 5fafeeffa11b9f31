from __future__ import annotations

import json
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelflens.functions.arithmetic import (
    mean_score,
    percent,
    percent_or_null,
    weighted_mean,
)
from shelflens.functions.text import normalize_name, to_report_json, object_keys, words

CENTS = st.integers(-(10**18), 10**18) | st.integers(-400, 400)


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema)
        .selectExpr(expression)
        .collect()
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=100, max_size=100))
@example(
    [
        (23, 160),
        (-23, 160),
        (23, -160),
        (201, 20000),
        (1234496, 10**7),
        (10**16 - 1, 2 * 10**20),
    ]
)
def test_percent_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    def reference_percent(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(10_000 * numerator, denominator)) + Fraction(1, 2)
        )
        return Decimal(hundredths if numerator * denominator > 0 else -hundredths) / 100

    pairs = [
        (numerator, denominator)
        for numerator, denominator in pairs
        if abs(numerator) < 10**10 * abs(denominator)
    ]
    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs
    ]
    actual = evaluate_expression(
        spark,
        "part decimal(38,2), whole decimal(38,2)",
        amounts,
        percent("part", "whole"),
    )
    assert actual == [reference_percent(*pair) for pair in pairs]


@pytest.mark.parametrize("function, undefined", [(percent, 0), (percent_or_null, None)])
def test_percent_with_zero_denominator_or_null_input(spark, function, undefined):
    rows = [(1, 0), (None, 5), (5, None)]
    assert (
        evaluate_expression(
            spark, "part bigint, whole bigint", rows, function("part", "whole")
        )
        == [undefined] * 3
    )


@pytest.mark.parametrize(
    "rows, mean",
    [
        ([(1.005, 3)], "1.01"),
        ([(1 / 3, 3), (0.0, 197)], "0.01"),
        ([(80.0, 3), (None, 1)], "60.00"),
        ([(80.0, 0)], "0.00"),
        ([], "0.00"),
    ],
)
def test_weighted_mean(spark, rows, mean):
    assert evaluate_expression(
        spark, "score double, weight bigint", rows, weighted_mean("score", "weight")
    ) == [Decimal(mean)]


def test_mean_score_rounds_to_nearest_double(spark):
    rows = [(Decimal("0.1"),), (Decimal("0.2"),), (Decimal("99.9999"),), (None,)]
    assert evaluate_expression(
        spark, "score decimal(9,4)", rows, mean_score("score")
    ) == [float(Fraction("100.2999") / 3)]


def test_normalize_name_lowercases_and_trims_only_ascii_spaces(spark):
    expected_by_name = {
        "  ÉCLAT  Ø ": "éclat  ø",
        "A\t": "a\t",
        "A\xa0": "a\xa0",
        " ": "",
        None: None,
    }
    assert evaluate_expression(
        spark,
        "name string",
        [(name,) for name in expected_by_name],
        normalize_name("name"),
    ) == list(expected_by_name.values())


def test_words_tokenizes_unicode_text(spark):
    actual = evaluate_expression(
        spark, "title string", [('Crêpe PAN, groß, 12" box – नया',)], words("title")
    )
    assert actual == [["CRÊPE", "PAN", "GROSS", "12", "BOX", "नया"]]


def test_object_keys_returns_null_unless_input_is_valid_json_object(spark):
    valid_objects = {
        ' {"a": 1, "a": null, "\\u00e4": {"inner": []}, "": 2} ': ["a", "a", "ä", ""],
        "{}": [],
    }
    # Synthetic, deliberately malformed JSON.
    malformed = [
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{}]',
        '{"a": 1,}',
        '{"a": 1, "b',
        '{"a\tb": 1}',
        "",
    ]
    non_objects = ['[{"a": 1}]', '"a"', "null", "7", None]
    rows = [(text,) for text in [*valid_objects, *malformed, *non_objects]]
    expected = [*valid_objects.values(), *[None] * len(malformed + non_objects)]
    assert (
        evaluate_expression(spark, "text string", rows, object_keys("text")) == expected
    )


def test_report_json_preserves_nulls_decimal_scale_and_special_characters(spark):
    text = 'a"\\\n\x1f😀'
    rows = [(text, None, Decimal("0"))]
    (actual,) = evaluate_expression(
        spark,
        "text string, gap date, share decimal(15,2)",
        rows,
        to_report_json("struct(*)"),
    )
    assert actual == '{"text":"a\\"\\\\\\n\\u001F😀","gap":null,"share":0.00}'
    assert json.loads(actual)["text"] == text
