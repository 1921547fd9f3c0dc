"""Test column expressions against pure Python equivalents. All malformed text is synthetic."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tastelab.frames import create_local_dataframe
from tastelab.functions import labels, numbers, text
from tests import brute_force
from tests.made_up import EDGE_CASE_COUNTS, EDGE_CASE_NUMBERS

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def python_bigint(value):
    if value is None or not re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def python_decimal(value):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII):
        return None
    if abs(float(value)) > 1e10:
        return None
    number = Decimal(value).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=60))
    return number if abs(number) < 10**9 else None


@few_examples
@given(
    st.lists(
        st.text("0123456789+- \t\n.e\x00\x1f", max_size=21), min_size=100, max_size=100
    )
)
def test_parse_bigint(spark, values):
    values += [*EDGE_CASE_COUNTS, str(2**63 - 1), str(-(2**63)), str(-(2**63) - 1)]
    assert evaluate(spark, numbers.parse_bigint, values) == list(
        map(python_bigint, values)
    )


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,11}\.?[0-9]{0,45}([eE][+-]?[0-9]{0,3})?", fullmatch=True
        ),
        min_size=30,
        max_size=30,
    )
)
def test_parse_decimal(spark, values):
    values += EDGE_CASE_NUMBERS
    assert evaluate(spark, numbers.parse_decimal, values) == list(
        map(python_decimal, values)
    )


def test_parse_decimal_does_not_hang_on_extreme_exponents(spark):
    values = ["1e-999999999", "1e999999999", "0e99999999999"]
    assert evaluate(spark, numbers.parse_decimal, values) == [0, None, 0]


def test_bin_start_rounds_down_for_negative_values(spark):
    values = [49, 50, 0, -1, -50, -51]
    starts = evaluate(spark, lambda x: numbers.bin_start(x, 50), values, "bigint")
    assert starts == [0, 50, 0, -50, -50, -100]
    with pytest.raises(ValueError, match="width"):
        numbers.bin_start(lit(1), 0)


def test_fixed_width_field_counts_code_points(spark):
    values = ["\U0001f3b5\U0001f3b5abcd", "xx a", "xx   d", "x"]
    fields = evaluate(spark, lambda x: text.fixed_width_field(x, 3, 3), values)
    assert fields == ["abc", "a", None, None]


def test_unquote_removes_all_quotes_then_trims(spark):
    values = ["'A'", " ''A'' ", "' A '", "A'B", "''", "\t'A'", None]
    assert evaluate(spark, text.unquote, values) == [
        "A",
        "A",
        "A",
        "AB",
        "",
        "\tA",
        None,
    ]


def test_fields_at_pads_missing_fields_with_null(spark):
    def extract_fields(line):
        return text.fields_at(text.split_fields(line), lit([3, 1]))

    fields = evaluate(spark, extract_fields, ["a, b , c ,d", "a", ",,"])
    assert fields == [["c", "a"], [None, "a"], ["", ""]]


def test_binary_label_is_zero_for_null_and_inexact_matches(spark):
    values = ["Electronic", "electronic", "Electronic ", None]
    assert evaluate(spark, lambda x: labels.binary_label(x, "Electronic"), values) == [
        1,
        0,
        0,
        0,
    ]


def test_hash_bucket_is_md5_of_seed_and_key(spark):
    keys = ["", "a", "É", "\U0001f3b5"]
    buckets = evaluate(spark, lambda _: labels.hash_bucket(5, "x", "x"), keys)
    assert buckets == [brute_force.bucket(5, key, key) for key in keys]
