"""Header splitting, repair and name normalisation (pure functions and the Spark column)."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulo.functions.headers import header_fields, normalize_name, repair_name, split_header


def test_normalize_examples():
    assert normalize_name("KM-Final") == "kmfinal"
    assert normalize_name(" km  inicial ") == "km_inicial"
    assert normalize_name("Extensão (km)") == "extensao_km"
    assert normalize_name("﻿id") == "id"
    assert normalize_name("___") == ""


@given(st.text())
def test_normalize_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once


def test_repair_utf8_and_latin1():
    utf8 = "Extensão (km)".encode("utf-8").decode("latin-1")
    latin = "Observação".encode("latin-1").decode("latin-1")
    assert repair_name(utf8) == "Extensão (km)"
    assert repair_name(latin) == "Observao"
    assert repair_name("﻿id".encode("utf-8").decode("latin-1")) == "﻿id"


def test_split_header_unnamed_duplicates_and_empty_names():
    header = "Município;;Unnamed: 3;a b;a_b; ;UNNAMED_x;%".encode("latin-1")
    fields = split_header(header)
    assert [f["header_name"] for f in fields][:3] == ["Município", "Unnamed: 1", "Unnamed: 3"]
    assert [f["unnamed"] for f in fields] == [False, True, True, False, False, False, True, False]
    kept = [(f["position"], f["column_name"]) for f in fields if not f["unnamed"]]
    assert kept == [(1, "municpio"), (4, "a_b"), (5, "a_b_2"), (6, "col_6"), (8, "col_8")]


def test_header_fields_column_matches_python(spark):
    headers = [
        "id;Data Inversa;Município;".encode("utf-8"),
        "﻿UF;Extensão (km);KM-Final".encode("utf-8"),
        "uf;Observação;Horário".encode("latin-1"),
    ]
    df = spark.createDataFrame([(h,) for h in headers], "h binary")
    got = [[tuple(f) for f in r[0]] for r in df.select(header_fields(F.col("h"))).collect()]
    want = [[tuple(f.values()) for f in split_header(h)] for h in headers]
    assert got == want
