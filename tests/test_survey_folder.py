"""Survey files given by position, with headers made up for the test."""

import datetime as dt
import logging

import pytest

from tabulo.functions.headers import bind_header
from tabulo.plans import survey_folder
from tabulo.plans.survey_folder import SurveyFolder

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark):
    files = [
        (1, "a.csv", "UTF-8", "uf;KM-Final;Observação;;Equipe;icm".encode(), DAY),
        (2, "a.csv", "UTF-8", "icm;uf;km_final;KM-Final;Faixa".encode(), DAY + dt.timedelta(1)),
        (3, "b.csv", "ISO-8859-1", "Observação;Latitud;U.F.".encode("latin-1"), DAY),
        (4, "long.csv", "UTF-8", b"uf;icm", DAY),
        (5, "empty.csv", "UTF-8-BOM", b"", DAY),
        (6, "a.csv", "UTF-8", b"km_final", DAY + dt.timedelta(1)),
        (7, "heads.csv", "UTF-8", b"icm", DAY),
    ]
    lines = [
        (1, 1, ["SP", "1", "x", "?", "Sul; 1", "20"]), (1, 2, ["SP", "1", None, None, None, "20"]), (1, 3, ["RJ", "2"]),
        (2, 1, ["20", "SP", "1", "9", "n"]), (2, 2, [None, "RJ", "2"]), (2, 3, [None, "RJ", "2"]), (2, 4, ["20", "SP", "1", None]),
        (3, 1, ["ok ", "-1", "NA"]), (3, 2, []), (4, 1, ["SP", "1", None]), (6, 1, ["1"]), (6, 2, ["2,5"]), (6, 3, ["01/02/2024"]), (6, 4, [" "]), (6, 5, ["1"]), (6, 6, ["NA"]),
    ]
    return SurveyFolder(
        spark.createDataFrame(files, "file_id long, file_name string, encoding string, header_raw binary, delivered_at timestamp"),
        spark.createDataFrame(lines, "file_id long, line_no long, fields array<string>"),
    )


def test_binding_prefers_exact_names():
    header = "KM-Final;km_final;Observação;Observacao;Unnamed: 4;;uf;UF".encode("latin-1")
    bound = bind_header(header, "ISO-8859-1", ["km_final", "observacao", "uf", "icm"])
    assert bound["positions"] == [2, 4, 7, 0] and bound["recovered"] == []
    assert [f["column_name"] for f in bound["others"]] == ["kmfinal", "observao", "uf_2"]


def test_columns_are_recovered(folder, spark, monkeypatch, caplog):
    rows = {(r["arquivo_origem"], r["linha"]): r for r in folder.stacked().collect()}
    # File 6 replaces the other two of its name, as the larger of equally late ones.
    assert sorted(rows) == [("a.csv", n) for n in range(1, 7)] + [("b.csv", 1), ("b.csv", 2)]
    b = rows["b.csv", 1]
    assert (b["observacao"], b["uf"], b["latitude"], b["recuperadas"]) == ("ok ", "NA", None, ["observacao"])
    assert [tuple(o) for o in b["outras"]] == [("latitud", "-1")]
    assert rows["b.csv", 2]["uf"] is None and rows["b.csv", 2]["outras"] == [] and rows["a.csv", 1]["recuperadas"] == []
    monkeypatch.setattr(SurveyFolder, "from_parquet", lambda *_: folder)
    with caplog.at_level(logging.INFO):
        survey_folder.lenient_header_recovery(spark, "")
    assert [r.message for r in caplog.records if ".csv" in r.message] == ["b.csv: recovered observacao", "long.csv: left out, a line has more fields than the header"]


def test_deliveries_are_compared_with_the_one_before(folder):
    found = {r["file_id"]: tuple(r)[2:] for r in folder.changes().collect()}
    assert found == {
        # Both have uf, kmfinal and icm: only the lines of RJ say the same there, once before and never now.
        2: (1, 0, 3, 4, ["observacao", "equipe"], ["km_final", "faixa"]),
        # Both have km_final: 1, 2, 2, 1 before; 1 twice among six lines now.
        6: (2, 2, 2, 4, ["icm", "uf", "kmfinal", "faixa"], []),
    }


def test_column_profile(folder):
    found = {r["coluna"]: tuple(r)[1:] for r in folder.column_profile().collect()}
    assert found == {
        "km_final": (1, 6, 5, 2, 1, 1, 1, 4, 10), "observao": (1, 2, 1, 0, 0, 0, 1, 1, 3), "latitud": (1, 2, 1, 1, 0, 0, 0, 1, 2),
        "uf": (1, 2, 0, 0, 0, 0, 0, 0, None), "icm": (1, 0, 0, 0, 0, 0, 0, 0, None),
    }
