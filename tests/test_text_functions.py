"""Column functions on small hand-built rows, odd cells included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulo.functions.text import (
    coordinate,
    dayfirst_date,
    fold_label,
    money,
    null_if_token,
    strict_bigint,
    whole_int,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    values = ["NA", "null", "", " ", "-", "Null", "N/A ", "#N/A N/A", "1.#QNAN", None, "x"]
    got = one_column(spark, values, null_if_token)
    assert got == [None, None, None, " ", "-", "Null", "N/A ", None, None, None, "x"]


def test_strict_bigint(spark):
    values = ["007", " -3 ", "+12", "\t5\n", "25.0", "1e2", "", "abc", "99999999999999999999", "-9223372036854775808", None]
    got = one_column(spark, values, strict_bigint)
    assert got == [7, -3, 12, 5, None, None, None, None, None, -9223372036854775808, None]


def test_dayfirst_dates(spark):
    values = [
        "03/06/2022", "3/6/2022", "2022-06-03", " 2022-6-3 ", "31/02/2022", "06/13/2022",
        "03/06/22", "03/06/2022 00:00:00", "sem data", "29/02/2024", "29/02/2023", None,
    ]
    got = one_column(spark, values, dayfirst_date)
    d = dt.date
    assert got == [
        d(2022, 6, 3), d(2022, 6, 3), d(2022, 6, 3), d(2022, 6, 3), None, None,
        None, None, None, d(2024, 2, 29), None, None,
    ]


def test_coordinates_round_half_even_in_double(spark):
    values = ["-20,000005", "-20,000025", " -21,482131", "-21.48213\t", "1.234,56", "NaN", "NA",
              "Infinity", "0", "-23,5", ".5", "1e-3", "1,5d", None]
    got = one_column(spark, values, coordinate)
    assert got == [-20.00001, -20.00002, -21.48213, -21.48213, None, None, None,
                   None, 0.0, -23.5, 0.5, 0.001, None, None]


def test_whole_int(spark):
    values = ["25", "25.0", " 25.00 ", "25.7", "1e2", "-2", "abc", "", None]
    got = one_column(spark, values, whole_int)
    assert got == [25, 25, 25, None, None, -2, None, None, None]


def test_money_rounds_half_up_to_cents(spark):
    from decimal import Decimal as D

    values = ["1234", "1234.5", "10.005", "10.0049999", "-0.005", "1.234,56", "1e3", " 7.1 ", None]
    got = one_column(spark, values, money)
    assert got == [D("1234.00"), D("1234.50"), D("10.01"), D("10.00"), D("-0.01"), None, None, D("7.10"), None]


@pytest.mark.parametrize(
    "raw,folded",
    [(" SIM", "sim"), ("Não", "nao"), ("poupança ", "poupanca"), ("SALÁRIO", "salario"), ("X", "x")],
)
def test_fold_label(spark, raw, folded):
    assert one_column(spark, [raw], fold_label) == [folded]
