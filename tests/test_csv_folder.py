"""Reading real CSV folders into the delivery tables: the golden files written as bytes."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tabulo.sources import csv_folder
from tabulo.plans.road import RoadPipeline
from tabulo.sources.csv_folder import deliveries_from_csv_folders


def write(folder: Path, name: str, data: bytes):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(data)


def test_golden_folders(spark):
    root = Path(tempfile.mkdtemp(prefix="tabulo-csv-"))
    acc, sur = root / "accidents", root / "surveys"
    write(acc, "a.csv", (
        "id;data_inversa;uf;municipio;latitude;longitude;\n"
        "1;03/06/2022;SP;SÃO PAULO;-23,550521;-46,633308;\n"
        "1;03/06/2022;SP;SÃO PAULO;-23,550521;-46,633308;\n"
        ";;;;;;\n"
        "2;04/06/2022;MG;BETIM;-19,96778;-44,19833;\n"
        "3;31/02/2022;RJ;NA;;;\n"
    ).encode("latin-1"))
    write(acc, "b.csv", (
        "uf;id;data_inversa;municipio;latitude;longitude\n"
        "MG;2;04/06/2022;BETIM;-19,96778;-44,19833\n"
        "BA;4;05/06/2022;SALVADOR;-12,97111;-38,51083\n"
    ).encode("latin-1"))
    # An over-long line rejects this file whole.
    write(acc, "c.csv", "id;data_inversa\n9;01/01/2022\n10;02/01/2022;extra\n".encode("latin-1"))
    survey = "UF;Extensão (km);Data;Latitude;Longitude;ICM\nSP;1;03/06/2022;-23,55052;-46,63331;25\nRJ;1;;;;70\nMG;1;05/06/2022;-19,96778;-44,19833;40\n"
    write(sur, "s1.csv", b"\xef\xbb\xbf" + survey.encode("utf-8"))
    write(sur, "s2.csv", b"\xef\xbb\xbf" + "\n".join(survey.split("\n")[:2]).encode("utf-8") + b"\n")

    d = deliveries_from_csv_folders(spark, str(acc), str(sur))
    cat = {r["file_name"]: r for r in d.catalog().collect()}
    assert (cat["c.csv"]["kept"], cat["c.csv"]["overflow_lines"]) == (False, 1)
    assert cat["s1.csv"]["encoding"] == "UTF-8-BOM" and cat["a.csv"]["lines"] == 5

    pipe = RoadPipeline(d)
    rows = sorted(
        (r["id"], r["municipio"], r["latitude"], r["uf_dnit"], r["data"], r["icm"], r["arquivo_origem"], r["extensao_km"])
        for r in pipe.enrich().collect()
    )
    day = dt.date(2022, 6, 3)
    assert rows == [
        (1, "SÃO PAULO", -23.55052, "SP", day, "25", "s1.csv", "1"),
        (1, "SÃO PAULO", -23.55052, "SP", day, "25", "s2.csv", "1"),
        (2, "BETIM", -19.96778, None, None, None, None, None),
        (3, None, None, "RJ", None, "70", "s1.csv", "1"),
        (4, "SALVADOR", -12.97111, None, None, None, None, None),
    ]


def test_odd_file_names_and_any_surplus_field(spark, tmp_path):
    far = "7;SP" + ";" * 100 + "x"
    # One field too many counts even if it is empty; a line break or separator in quotes is none.
    lines = {
        "with space.csv": ("7;SP", "SP", None), "cópia (1).csv": ("8;RJ", "RJ", None), "a+b.csv": ("9", None, None), "far.csv": (far, "SP", ";" * 99 + "x"),
        "empty field.csv": ("7;SP;", "SP", ""), "break.csv": ('7;"S\n;""P"', 'S\n;"P', None), "long break.csv": ('7;"S\n;P";"a;"', "S\n;P", '"a;"'),
    }
    for name, (line, *_) in lines.items():
        (tmp_path / name).write_text(f"id;uf\n{line}\n", encoding="latin-1")
    (tmp_path / "nothing.csv").write_text("")
    files, rows = csv_folder.read_csv_folder(spark, str(tmp_path), "acidentes")
    names = {r.file_id: r.file_name for r in files.collect()}
    found = {names[r.file_id]: (r.uf, r.overflow) for r in rows.collect()}
    assert found == {name: (uf, surplus) for name, (_, uf, surplus) in lines.items()}
    counts = rows.groupBy("file_id").agg(F.count("overflow").alias("n")).collect()
    assert {names[r.file_id]: r.n for r in counts} == {name: int(surplus is not None) for name, (*_, surplus) in lines.items()}
    assert "nothing.csv" in names.values()
