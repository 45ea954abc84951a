"""Reports over the accident folder, on rows made for the test and by their laws."""

import datetime as dt
import logging
from dataclasses import replace
from itertools import combinations

from pyspark.sql import functions as F

from tabulo.functions.names import plain_capitals, ungarbled
from tabulo.plans import accident_reports
from tabulo.plans.accident_reports import fatal_patterns, municipality_counts, row_history
from tabulo.plans.road import RoadPipeline
from tabulo.sources.deliveries import Deliveries
from tabulo.sources.schemas import ACCIDENT_COLUMNS, SURVEY_COLUMNS
from test_road_properties import FILES, accident_row


def hour(n):
    return dt.datetime(2022, 7, 1, n)


def test_rows_leave_and_come_back(spark):
    header = ";".join(ACCIDENT_COLUMNS).encode()
    at = {1: ("a.csv", 1), 2: ("a.csv", 2), 3: ("a.csv", 4), 4: ("a.csv", 5), 5: ("b.csv", 2), 6: ("b.csv", 3), 7: ("a.csv", 5)}
    files = [(i, "acidentes", name, "UTF-8", header, hour(h)) for i, (name, h) in at.items()]
    # Delivery 3 can't be read, and 4 is replaced in the moment it arrives.
    rows = [(1, "1"), (1, "1"), (2, "2"), (3, "1"), (4, "9"), (5, "1"), (6, "3"), (7, "1"), (7, None)]
    schema = "file_id long, " + ", ".join(f"{c} string" for c in (*ACCIDENT_COLUMNS, "overflow"))
    rows = [accident_row(f, id=i, **({"overflow": "x"} if f == 3 else {})) for f, i in rows]
    none = spark.createDataFrame([], "file_id long, " + ", ".join(f"{c} string" for c in (*SURVEY_COLUMNS, "overflow")))
    found = row_history(Deliveries(spark.createDataFrame(files, FILES), spark.createDataFrame(rows, schema), none))
    spans = sorted(((r["id"], r["valido_de"], r["valido_ate"]) for r in found.collect()), key=str)
    assert spans == [(1, hour(1), hour(3)), (1, hour(5), None), (2, hour(2), hour(4)), (3, hour(3), None)]


def test_history_holds_the_state_of_any_time(spark, sf_small):
    d = Deliveries.from_parquet(spark, sf_small)
    history = row_history(d).cache()
    times = [r[0] for r in d.source_files.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    for t in (times[len(times) // 2], times[-1]):
        state = RoadPipeline(replace(d, source_files=d.source_files.filter(F.col("delivered_at") <= t), _bound=None)).accident_distinct()
        then = history.filter((F.col("valido_de") <= t) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > t))).select(*ACCIDENT_COLUMNS)
        assert state.exceptAll(then).isEmpty() and then.exceptAll(state).isEmpty() and not state.isEmpty()
    history.unpersist()


def test_municipality_names():
    assert [ungarbled(n) for n in ("SÃ£o JosÃ©", "São", "SAO", "東", "")] == ["São José", "São", "SAO", "東", ""]
    assert {plain_capitals(n) for n in ("São José", " são \t josé ", "SAO JOSE")} == {"SAO JOSE"}


def test_accidents_by_municipality(spark, monkeypatch, caplog):
    rows = [
        (1, "SP", "SÃ£o JosÃ©", 1), (1, "SP", "SÃ£o JosÃ©", None), (1, "sp ", "são josé", 0), (2, "SP", "SAO JOSE", 0),
        (2, "RJ", "Rio", 2), (3, "SP", " ", 1), (None, "SP", "Rio", 1), (4, None, "Rio", 1), (4, "SP", None, 1),
    ]
    accidents = spark.createDataFrame(rows, "id long, uf string, municipio string, mortos long")
    want = {("SP", "SAO JOSE", 2, 1, 1, 3), ("RJ", "RIO", 1, 1, 2, 1)}
    assert {tuple(r)[:6] for r in municipality_counts(accidents).collect()} == want
    assert municipality_counts(accidents.limit(0)).count() == 0
    monkeypatch.setattr(accident_reports.RoadPipeline, "from_parquet", lambda *_: type("Pipe", (), {"prepare_accidents": lambda _: accidents})())
    with caplog.at_level(logging.INFO):
        assert accident_reports.accidents_by_municipality(spark, "").count() == 2
    assert "2 accident rows had a garbled municipality name repaired" in caplog.text


def test_fatal_patterns_equal_all_sets_counted(spark):
    names = accident_reports.CIRCUMSTANCES
    rows = [(n % 90 or None, *[None if (n + i) % 11 == 0 else f"v{n * (i + 3) // 7 % (i + 2)}" for i in range(6)], n % 13 == 0 and 1 or None) for n in range(200)]
    accidents = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} string" for c in names) + ", mortos long")
    has, fatal = {}, set()
    for i, *values, dead in rows:
        if i is not None:
            has.setdefault(i, set()).update(f"{c}={v}" for c, v in zip(names, values) if v is not None)
            fatal |= {i} if dead else set()
    counts = {}
    for i, items in has.items():
        for size in (1, 2, 3):
            for s in combinations(sorted(items), size):
                n, f = counts.get(s, (0, 0))
                counts[s] = n + 1, f + (i in fatal)
    want = {s: c for s, c in counts.items() if c[0] * 100 >= 20 * len(has)}
    found = fatal_patterns(accidents, least_pct=20).collect()
    assert len(found) == len(want) > 20
    assert {tuple(r["circunstancias"]): (r["acidentes"], r["fatais"]) for r in found} == want
    assert all(abs(r["lift"] - r["fatais"] / r["acidentes"] * len(has) / len(fatal)) < 1e-9 for r in found)
    assert {r["lift"] for r in fatal_patterns(accidents.withColumn("mortos", F.lit(0)), 50).collect()} == {None}
    assert fatal_patterns(accidents.limit(0)).count() == 0


def test_sets_are_formed_by_all_tasks(spark):
    accidents = spark.createDataFrame([(n, *"abcdef", n % 2) for n in range(20)], "id long, " + ", ".join(f"{c} string" for c in accident_reports.CIRCUMSTANCES) + ", mortos long")
    sets = fatal_patterns(accidents)
    assert sets.count() == 6 + 15 + 20
    # Spark joins small tasks unless their number is given.
    assert "REPARTITION_BY_NUM" in sets._jdf.queryExecution().executedPlan().toString()
