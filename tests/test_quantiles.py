"""Exact quantiles against sorted lists."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabulo.operators import quantiles

TERCILES = [Fraction(1, 3), Fraction(2, 3)]


def test_terciles_of_many_values_collect_only_a_few(spark, monkeypatch):
    n, parsed = 300_000, []
    parse = quantiles._parse
    monkeypatch.setattr(quantiles, "_parse", lambda *a: parsed.append(a) or parse(*a))
    # 7 and n share no factor, so every value from 0 to n - 1 occurs once.
    df = spark.range(n).select((F.col("id") * 7 % n).alias("v"))
    found = quantiles.exact_quantiles(df, "v", TERCILES)
    assert found == pytest.approx([(n - 1) / 3, 2 * (n - 1) / 3])
    assert len(parsed) < 100


def test_several_columns_with_nulls_and_ties(spark):
    rows = [(1, 5.0, None), (2, 5.0, None), (None, 5.0, None), (10, 7.5, None)]
    df = spark.createDataFrame(rows, "a int, b double, c int")
    found = quantiles.exact_quantiles_by_column(df, {"a": [0.5], "b": [0.0, 0.5, 1.0], "c": [0.5]})
    assert found == {"a": [2.0], "b": [5.0, 5.0, 7.5], "c": [None]}
