"""Test column expressions against hand-picked cases and Python reference implementations."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rooftop.functions import labels, parsing

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def reference_parse_number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text)
        else None
    )


@few_examples
@given(st.lists(st.text("0123456789 .+-ef\n٣", max_size=6), min_size=200, max_size=200))
def test_numeric_parsing_matches_python_reference(spark, texts):
    assert evaluate(spark, parsing.parse_number, texts) == [
        reference_parse_number(text) for text in texts
    ]
    expected_prices = [
        reference_parse_number(re.sub("[^0-9.]", "", text)) for text in texts
    ]
    assert evaluate(spark, parsing.parse_price, texts) == expected_prices


def test_formats_numbers_without_scientific_notation(spark):
    numbers = [
        0.0,
        3.0,
        -2.5,
        1.2e7,
        12345678.25,
        -1e7 - 0.5,
        1e-4,
        1.25e-7,
        1e22,
        1.5e30,
        math.pi,
    ]
    expected = [np.format_float_positional(number, trim="-") for number in numbers]
    assert evaluate(spark, labels.plain_decimal, numbers) == expected
