"""Test column expressions against Python reference implementations, using synthetic edge cases."""

import csv
import math
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    measure_sum,
    money_sum,
    percent_half_away,
    ratio_half_away,
    ratio_half_even,
    round_half_even,
)
from dockledger.functions.csv_text import parse_csv_line, format_plain_number
from dockledger.functions.fields import MISSING_TOKENS, is_malformed, parse_field
from dockledger.functions.quantiles import quantized_quantiles
from dockledger.functions.text import normalise_status
from dockledger.schemas import FieldType
from tests.support import frame

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column, values, dtype="string"):
    return [
        row[0]
        for row in frame(spark, f"x {dtype}", zip(values)).select(column).collect()
    ]


def all_strings(alphabet, max_len):
    return [
        "".join(chars)
        for size in range(max_len + 1)
        for chars in product(alphabet, repeat=size)
    ]


def number(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def whole(text):
    return (
        int(float(text)) if re.fullmatch(r" *[+-]?[0-9]{1,9}(\.0*)? *", text) else None
    )


@pytest.mark.parametrize(
    ("kind", "read"), [(FieldType.NUMBER, number), (FieldType.WHOLE, whole)]
)
def test_numeric_parsing_matches_reference_grammar(spark, kind, read):
    texts = all_strings("019.eE+- \t\ndfxp,", 4) + [
        "inf",
        "Infinity",
        "0x1p3",
        "1e308",
        "1e309",
    ]
    texts += ["9" * digits for digits in (9, 10, 299, 308, 309)]
    texts += ["\N{ARABIC-INDIC DIGIT ONE}", "1\0"]
    assert evaluate(spark, parse_field("x", kind), texts) == [
        read(text) for text in texts
    ]


def test_date_parsing_rejects_invalid_dates_and_extra_characters(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2024-1-5": date(2024, 1, 5)}
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-01",
        "0999-01-01",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    invalid += [
        "2024-01-05 10:00",
        "2024-01-5T",
        "2024/01/05",
        "2024-001-05",
        "2024-0-1",
    ]
    actual = evaluate(spark, parse_field("x", FieldType.DATE), [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


@pytest.mark.parametrize("kind", FieldType)
def test_missing_values_are_null_but_not_malformed(spark, kind):
    texts = [*MISSING_TOKENS, None]
    assert set(evaluate(spark, parse_field("x", kind), texts)) == {None}
    assert set(evaluate(spark, is_malformed("x", kind), texts)) == {False}


def test_whitespace_and_inexact_null_tokens_are_valid_text_but_malformed_numbers(spark):
    texts = [" ", " NA", "na", "NONE"]
    assert evaluate(spark, parse_field("x", FieldType.TEXT), texts) == texts
    assert all(evaluate(spark, is_malformed("x", FieldType.NUMBER), texts))


@few_examples
@given(st.lists(st.text("aZéØ2 \t\n\xa0\N{EM SPACE}-_'/", max_size=12), min_size=50))
def test_normalise_status_trims_and_title_cases(spark, texts):
    texts += ["Delivered", "in-transit", "won't load", "2nd attempt"]
    assert evaluate(spark, normalise_status("x"), texts) == [
        text.strip().title() for text in texts
    ]


def test_half_even_rounding_matches_numpy(spark):
    values = [thousandths / 1000 for thousandths in range(-5000, 20000, 5)] + [6961.125]
    assert evaluate(spark, round_half_even("x", 2), values, "double") == list(
        np.round(values, 2)
    )


def test_half_even_and_half_away_rounding_differ_on_tie(spark):
    df = frame(spark, "total double, n int", [(570812.25, 82)])
    means = df.select(
        *(ratio("total", "n", 2) for ratio in (ratio_half_even, ratio_half_away))
    )
    assert tuple(means.first()) == (6961.12, 6961.13)


def test_half_away_rounding_is_exact_on_ties_and_near_ties(spark):
    def reference_ratio(numerator, denominator, scale, places):
        if not denominator:
            return None
        scaled = Fraction(numerator * scale * 10**places, denominator)
        return (
            math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled) / 10**places
        )

    pairs = [(a, b) for a in range(-45, 46) for b in (-400, -8, 0, 3, 8, 200, 2000)]
    pairs += [(10**15 + offset, 8 * 10**15) for offset in (-1, 0, 1)]
    result = frame(spark, "a bigint, b bigint", pairs).select(
        ratio_half_away("a", "b", 2), percent_half_away("a", "b", 1)
    )
    expected = [
        (reference_ratio(a, b, 1, 2), reference_ratio(a, b, 100, 1)) for a, b in pairs
    ]
    assert [tuple(row) for row in result.collect()] == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randint(-(10**n), 10**n)) / 100 for n in [*range(1, 16)] * 40
    ]
    amounts += [Decimal("1.10")] * 1000
    df = frame(spark, "x double", zip(map(float, amounts))).repartition(partitions)
    assert df.agg(money_sum("x")).first()[0] == float(sum(amounts))
    quantities = [amount for amount in amounts if abs(amount) < 10**12]
    assert df.filter("abs(x) < 1e12").agg(measure_sum("x")).first()[0] == float(
        sum(quantities)
    )


@pytest.mark.parametrize("value", [1e20, 1e30, -1e40, 1e308, math.inf])
def test_sums_and_means_do_not_overflow_on_large_values(spark, value):
    totals = frame(spark, "x double", [(value,), (10.0,), (None,)]).agg(
        money_sum("x").alias("money"), measure_sum("x").alias("measure")
    )
    assert tuple(totals.first()) == (value, value)
    if abs(value) < 1e300:
        assert totals.select(ratio_half_away("money", "2", 2)).first()[
            0
        ] == pytest.approx(value / 2)


def test_measure_sum_preserves_very_small_values(spark):
    assert (
        frame(spark, "x double", [(1e-13,)] * 2).agg(measure_sum("x")).first()[0]
        == 2e-13
    )


def test_quantized_quantiles_skip_nulls_and_handle_extreme_values(spark):
    quantiles = quantized_quantiles(F.col("x"), [0.0, 0.5, 1.0], step=0.5)
    values = [-1e300, 0.9, 1.4, 2.1, 1234567.0, None]
    assert evaluate(spark, quantiles, values, "double") == [
        pytest.approx([-1e300, 1.5, 1234500])
    ]


def test_parse_csv_line_matches_csv_module_or_returns_null_if_malformed(spark):
    def reference_parse(line):
        if not re.fullmatch(r'(,("([^"]|"")*"|[^",]*))+', f",{line}"):
            return None
        return next(csv.reader([line])) or [""]

    lines = all_strings('a," \\', 5) + ['"' + 'x""' * 20_000 + '",b', '"a",' * 20_000]
    assert evaluate(spark, parse_csv_line("x"), lines) == [
        reference_parse(line) for line in lines
    ]


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_formatted_numbers_round_trip_without_scientific_notation(spark, values):
    values += [1e7, 14171674.8, 0.0001]
    texts = evaluate(spark, format_plain_number("x"), values, "double")
    assert all(re.fullmatch(r"-?[0-9]+\.[0-9]+", text) for text in texts)
    assert [float(text) for text in texts] == values
    assert texts[-3:] == ["10000000.0", "14171674.8", "0.0001"]
